SELECT *, false AS rebuilt FROM stg_order_items
WHERE order_date IS NULL OR order_date NOT BETWEEN '2024-03-01' AND '2024-03-31'
UNION ALL
SELECT *, true FROM stg_order_items_backfill WHERE order_date BETWEEN '2024-03-01' AND '2024-03-31'
