-- Uses: validation_raw AS raw, documents
WITH checks AS (
    SELECT logged_at::DATE AS log_date,
        if(json_type(doc, '$.suite') = 'VARCHAR', doc ->> '$.suite', NULL) AS suite,
        if(json_type(doc, '$.etl_name') = 'VARCHAR', doc ->> '$.etl_name', NULL) AS etl_name,
        if(json_type(entry, '$.rule') = 'VARCHAR', entry ->> '$.rule', NULL) AS rule_kind,
        if(json_type(entry, '$.column') = 'VARCHAR', entry ->> '$.column', NULL) AS column_name,
        try_cast(regexp_extract(json_extract(entry, '$.checked'), '^-?\d+$') AS BIGINT) AS checked,
        try_cast(regexp_extract(json_extract(entry, '$.failed'), '^-?\d+$') AS BIGINT) AS failed,
        json_extract(entry, '$.success')::VARCHAR = 'false' AS is_failure
    FROM (
        SELECT logged_at, doc, unnest(doc -> '$.results[*]') AS entry
        FROM (SELECT DISTINCT * FROM documents))
    WHERE json_type(entry) = 'OBJECT')
SELECT log_date, suite, rule_kind, column_name, count(*) AS checks,
    count(*) FILTER (is_failure) AS failed_checks,
    count(DISTINCT etl_name) FILTER (is_failure) AS failing_jobs,
    coalesce(sum(checked) FILTER (failed IS NOT NULL), 0)::BIGINT AS rows_checked,
    coalesce(sum(failed) FILTER (checked IS NOT NULL), 0)::BIGINT AS rows_failed,
    rows_failed / nullif(rows_checked, 0) AS failure_rate
FROM checks
GROUP BY log_date, suite, rule_kind, column_name
