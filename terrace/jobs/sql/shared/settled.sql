-- The settled rows of the live order items and of their rebuild, with revenue in whole cents.
SELECT *, (round(try_cast(quantity * price AS DECIMAL(28, 8)), 2) * 100)::BIGINT AS cents
FROM (
    SELECT *, true AS is_old FROM stg_order_items
    UNION ALL
    SELECT *, false FROM stg_order_items_backfill)
WHERE ts_received::DATE < (SELECT max(ts_received)::DATE - 1 FROM stg_order_items)
