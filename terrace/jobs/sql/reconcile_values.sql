-- Uses: settled
SELECT *, bool_and(passed) OVER () AS all_passed
FROM (
    SELECT store_id,
        coalesce(sum(quantity) FILTER (is_old), 0)::BIGINT AS old_units,
        coalesce(sum(quantity) FILTER (NOT is_old), 0)::BIGINT AS new_units,
        coalesce(sum(cents) FILTER (is_old), 0)::BIGINT AS old_cents,
        coalesce(sum(cents) FILTER (NOT is_old), 0)::BIGINT AS new_cents,
        old_units = new_units AND old_cents = new_cents AS passed
    FROM settled
    GROUP BY store_id)
