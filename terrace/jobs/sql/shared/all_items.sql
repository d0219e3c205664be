-- The staged items, with a null load_no, and the batches.
SELECT * FROM stg_order_items
UNION ALL BY NAME
SELECT * FROM order_batches
