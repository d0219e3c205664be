-- Uses: validation_raw AS raw, documents
WITH runs AS (
    SELECT doc ->> '$.etl_name' AS etl_name, doc ->> '$.suite' AS suite, logged_at,
        bool_and((doc ->> '$.success') = 'true') AS passed
    FROM documents
    WHERE json_type(doc, ['$.etl_name', '$.suite', '$.success']) = ['VARCHAR', 'VARCHAR', 'BOOLEAN']
    GROUP BY ALL)
SELECT etl_name, suite, min(logged_at) AS first_failed_at, max(logged_at) AS last_failed_at,
    count(*) AS failed_runs, recovered_at
FROM (
    SELECT *, min(logged_at) FILTER (passed) OVER (PARTITION BY etl_name, suite ORDER BY logged_at DESC)
        AS recovered_at
    FROM runs)
WHERE NOT passed
GROUP BY ALL
HAVING count(*) >= 2
