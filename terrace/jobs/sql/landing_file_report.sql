-- Uses: landed_records AS raw, documents
SELECT file_path, files.feed, notices, count(doc) AS loaded, count(src) - count(doc) AS rejected,
    min(line_no) FILTER (doc IS NULL) AS first_rejected_line,
    CASE WHEN loaded + rejected = 0 THEN 'empty' WHEN rejected = 0 THEN 'loaded'
        WHEN loaded = 0 THEN 'failed' ELSE 'partial' END AS outcome
FROM (SELECT file_path, feed, count(*) AS notices FROM landing_files GROUP BY ALL) AS files
LEFT JOIN documents USING (file_path)
GROUP BY file_path, files.feed, notices
