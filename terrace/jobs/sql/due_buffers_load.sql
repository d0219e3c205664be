-- Uses: etl_buffer AS raw, documents
SELECT etl_name, buffered > 500 AND registered AS loaded, buffered AS rows_before,
    if(loaded, 0, buffered) AS rows_after, if(loaded, elements, 0)::BIGINT AS history_rows
FROM (
    SELECT etl_name, etl_name IN (SELECT etl_name FROM etl_registry) AS registered,
        count(*) AS buffered, coalesce(sum(json_array_length(doc, '$.payload')), 0) AS elements
    FROM documents
    GROUP BY etl_name)
