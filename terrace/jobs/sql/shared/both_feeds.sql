-- The raw rows of both feeds.
SELECT 'orders' AS feed, * FROM raw_orders
UNION ALL
SELECT 'targets', * FROM raw_targets
