-- Uses: raw_orders AS raw, documents, item_texts
SELECT raw_id, item_index, id, sku, if(loaded_at < '2024-07-15', 'backfill', 'incremental') AS origin
FROM item_texts
