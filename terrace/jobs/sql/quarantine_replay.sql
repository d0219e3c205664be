-- Uses: repaired_orders AS raw, documents, item_texts
SELECT raw_id, item_index, id, sku, date_trunc('week', loaded_at)::DATE AS load_week, replayed
FROM item_texts
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY load_week DESC) = 1
