-- Uses: raw_orders AS raw, documents, item_texts, items
SELECT id, ts_received, store_id, order_number, order_date, status, customer_ref, parent_id, sku,
    quantity, price, true AS promoted
FROM items
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY date_trunc('week', loaded_at) DESC) = 1
