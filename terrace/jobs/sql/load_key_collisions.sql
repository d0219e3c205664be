SELECT aov, count(*) AS row_count, count(DISTINCT (store_id, target_date)) AS store_days,
    count(DISTINCT store_id) AS stores, min(target_date) AS first_date, max(target_date) AS last_date
FROM stg_targets
WHERE aov IS NOT NULL AND target_date IS NOT NULL
GROUP BY aov
HAVING store_days > 1
