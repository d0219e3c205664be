-- Uses: settled
SELECT * EXCLUDE (is_old, cents), count(*) FILTER (is_old) AS old_copies,
    count(*) FILTER (NOT is_old) AS new_copies
FROM settled
GROUP BY ALL
HAVING old_copies <> new_copies
