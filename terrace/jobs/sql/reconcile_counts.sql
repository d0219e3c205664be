-- Uses: settled
SELECT (SELECT max(ts_received)::DATE - 1 FROM stg_order_items) AS cutoff,
    count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count,
    old_count = new_count AS passed
FROM (SELECT DISTINCT is_old, id, ts_received FROM settled WHERE id IS NOT NULL)
