-- Uses: settled
SELECT ts_received::DATE AS received_date, count(*) FILTER (in_old) AS old_count,
    count(*) FILTER (in_new) AS new_count, count(*) FILTER (NOT in_new) AS only_old,
    count(*) FILTER (NOT in_old) AS only_new, only_old + only_new = 0 AS passed
FROM (
    SELECT id, ts_received, bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new
    FROM settled
    WHERE id IS NOT NULL
    GROUP BY ALL)
GROUP BY received_date
