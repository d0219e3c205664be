-- Uses: raw_orders AS raw, documents, item_texts
WITH stored AS (
    SELECT 'prod_raw' AS table_name, raw_id, store_id, loaded_at FROM raw
    UNION ALL
    SELECT 'dev_raw', raw_id, store_id, loaded_at FROM raw WHERE loaded_at < '2024-07-22'
    UNION ALL
    SELECT 'dev_history', raw_id, store_id, loaded_at FROM item_texts WHERE loaded_at < '2024-07-22')
SELECT table_name, store_id, count(raw_id) AS row_count, count(DISTINCT raw_id) AS raw_rows,
    max(loaded_at) AS last_loaded_at
FROM (
    SELECT DISTINCT unnest(['prod_raw', 'dev_raw', 'dev_buffer', 'dev_history']) AS table_name, store_id
    FROM raw)
LEFT JOIN stored USING (table_name, store_id)
GROUP BY ALL
