WITH verdicts AS (
    SELECT store_id, uploaded_at IS NOT NULL AS upload_time_typed,
        target_date IS NOT NULL AS date_typed,
        gross_revenue >= 0 AND NOT isnan(gross_revenue) AS revenue_not_negative,
        target_year = year(target_date) AS year_of_date
    FROM stg_targets)
SELECT *, bool_and(success) OVER (PARTITION BY store_id) AS suite_success
FROM (
    SELECT store_id, rule_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed,
        failed = 0 AS success
    FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (store_id))))
    GROUP BY store_id, rule_name)
