-- The distinct items of each order's newest version that are dated and not cancelled.
SELECT DISTINCT id, ts_received, store_id, order_number, order_date, status, customer_ref,
    parent_id, sku, quantity, price
FROM (
    SELECT * FROM items
    WHERE id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY id ORDER BY ts_received DESC NULLS LAST) = 1)
WHERE order_date IS NOT NULL AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
