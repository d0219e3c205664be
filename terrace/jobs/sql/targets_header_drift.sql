-- Uses: raw_targets AS raw, documents
WITH objects AS (
    SELECT raw_id, store_id, loaded_at, json_keys(element) AS present,
        ['Date', 'Day of week', 'Month', 'Year', 'Gross Revenue', 'Shipped Orders', 'Markup',
            'First-time Buyers', 'Returning Buyers', 'DR Media Budget', 'AOV', 'OmniCOS',
            'Online CAC'] AS mapped
    FROM (SELECT * EXCLUDE (src, doc), unnest(doc -> '$.payload[*]') AS element FROM documents)
    WHERE json_type(element) = 'OBJECT')
SELECT store_id, header, if(header IN mapped, 'missing', 'unmapped') AS drift_kind,
    count(*) AS element_count, count(DISTINCT raw_id) AS upload_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT *, unnest(present || mapped) AS header FROM objects)
WHERE NOT (header IN mapped AND header IN present)
GROUP BY ALL
