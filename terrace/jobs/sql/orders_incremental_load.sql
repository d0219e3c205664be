-- Uses: raw_orders AS raw, documents, item_texts, items
SELECT *
FROM (
    SELECT *, NULL::DATE AS load_week FROM stg_order_items
    UNION ALL
    SELECT id, ts_received, store_id, order_number, order_date, status, customer_ref, parent_id,
        sku, quantity, price, date_trunc('week', loaded_at)::DATE
    FROM items)
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY load_week DESC NULLS LAST) = 1
