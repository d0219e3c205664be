SELECT raw_id, store_id, loaded_at, count(*) OVER document AS deliveries,
    max(loaded_at) OVER document AS last_loaded_at
FROM raw_orders
WHERE src IS NOT NULL
WINDOW document AS (PARTITION BY store_id, src)
QUALIFY row_number() OVER (document ORDER BY loaded_at, raw_id) = 1
