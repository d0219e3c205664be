-- Uses: raw_orders AS raw, documents, item_texts, items
SELECT id, ts_received, store_id, order_number, order_date, status, customer_ref, parent_id, sku,
    quantity, price
FROM items
