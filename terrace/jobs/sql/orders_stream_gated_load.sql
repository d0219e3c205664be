-- Uses: raw_orders AS raw, documents, item_texts, gated_loads
SELECT raw_id, item_index, id, ts_received, sku, quantity, load_no
FROM item_texts JOIN gated_loads ON slot = time_bucket(INTERVAL 5 MINUTE, loaded_at)
QUALIFY id IS NULL OR load_no = max(load_no) OVER (PARTITION BY id)
