-- Uses: landed_records AS raw, documents
WITH work AS (
    SELECT feed, 'ingest' AS step_name, landed_at, landed_at < '2024-07-30 12:00:00' AS done
    FROM (SELECT DISTINCT file_path, feed, landed_at FROM landing_files)
    UNION ALL
    SELECT feed, step_name, landed_at, landed_at < done_before
    FROM (SELECT file_path FROM documents WHERE doc IS NOT NULL)
    JOIN (SELECT DISTINCT file_path, feed, landed_at FROM landing_files) USING (file_path)
    JOIN (VALUES
        ('capture', TIMESTAMP '2024-07-30 12:00:00', TIMESTAMP '2024-07-30 00:00:00'),
        ('load', TIMESTAMP '2024-07-30 00:00:00', TIMESTAMP '2024-07-29 12:00:00')
    ) AS steps (step_name, offered_before, done_before) ON landed_at < offered_before)
SELECT feed, step_name, count(*) FILTER (done) AS handled, count(*) FILTER (NOT done) AS waiting,
    min(landed_at) FILTER (NOT done) AS oldest_landed_at,
    date_diff('microsecond', oldest_landed_at, (SELECT max(landed_at) FROM landing_files)) // 1000000 AS lag_seconds
FROM (SELECT feed, unnest(['ingest', 'capture', 'load']) AS step_name FROM (VALUES ('orders'), ('targets')) AS f (feed))
LEFT JOIN work USING (feed, step_name)
GROUP BY feed, step_name
