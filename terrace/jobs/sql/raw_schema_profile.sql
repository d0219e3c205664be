-- Uses: raw_orders AS raw, documents
WITH RECURSIVE nodes AS (
    SELECT raw_id, loaded_at, '' AS json_path, doc AS node FROM documents WHERE doc IS NOT NULL
    UNION ALL
    SELECT raw_id, loaded_at, json_path || '/' || coalesce(unnest(json_keys(node)), '*'),
        unnest(if(json_type(node) = 'ARRAY', json_extract(node, '$[*]'), json_extract(node, '$.*')))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT json_path,
    CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(node))
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT raw_id) AS document_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM nodes
WHERE json_path <> ''
GROUP BY ALL
