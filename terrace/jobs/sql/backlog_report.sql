SELECT *,
    CASE WHEN registry_rows = 0 THEN 'unregistered' WHEN buffered_rows = 0 THEN 'empty'
        WHEN buffered_rows > 500 THEN 'due' WHEN wait_seconds > 86400 THEN 'stale'
        ELSE 'waiting' END AS backlog_state
FROM (
    SELECT etl_name, count(captured_at) AS buffered_rows, count(*) - buffered_rows AS registry_rows,
        ((SELECT epoch_us(max(captured_at)) FROM etl_buffer) - epoch_us(min(captured_at))) // 1000000
            AS wait_seconds
    FROM (SELECT etl_name, captured_at FROM etl_buffer UNION ALL SELECT etl_name, NULL FROM etl_registry)
    GROUP BY etl_name)
