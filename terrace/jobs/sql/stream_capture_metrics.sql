-- Uses: raw_orders AS raw, documents
SELECT time_bucket(INTERVAL 5 MINUTE, loaded_at) AS slot_start, count(*) AS raw_rows,
    count(DISTINCT store_id) AS store_count, coalesce(sum(strlen(src)), 0)::BIGINT AS src_bytes,
    count(*) - count(doc) AS unreadable,
    coalesce(sum(json_array_length(doc, '$.products')), 0)::BIGINT AS item_count
FROM documents
GROUP BY ALL
