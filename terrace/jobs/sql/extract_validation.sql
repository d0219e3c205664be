-- Uses: raw_targets AS raw, documents, day_texts
WITH verdicts AS (
    SELECT target_date IS NOT NULL AS date_present, gross_revenue IS NOT NULL AS revenue_present,
        regexp_full_match(target_date, '\d{4}-\d\d-\d\d') AS date_form,
        day_of_week IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
            AS weekday_known,
        regexp_full_match(markup, '\d+(\.\d+)?') AND try_cast(markup AS DOUBLE) BETWEEN 1 AND 10
            AS markup_range,
        CASE WHEN uploaded_at IS NOT NULL AND target_date IS NOT NULL
            THEN count(*) OVER (PARTITION BY store_id, uploaded_at, target_date) = 1 END AS day_unique
    FROM day_texts)
SELECT *, bool_and(success) OVER () AS suite_success
FROM (
    SELECT rule_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed,
        failed = 0 AS success
    FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(*)))
    GROUP BY rule_name)
