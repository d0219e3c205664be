-- Uses: landed_records AS raw, documents, item_texts, items
WITH batch AS (SELECT * FROM items WHERE feed = 'orders')
SELECT *, NULL AS file_path FROM stg_order_items ANTI JOIN batch USING (id)
UNION ALL
SELECT id, ts_received, store_id, order_number, order_date, status, customer_ref, parent_id, sku,
    quantity, price, file_path
FROM batch
