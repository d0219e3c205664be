SELECT * FROM stg_order_items AS staged
WHERE NOT EXISTS (SELECT 1 FROM order_batches WHERE order_batches.parent_id = staged.id)
