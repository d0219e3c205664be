SELECT raw_id, store_id, src, time_bucket(INTERVAL 5 MINUTE, loaded_at) + INTERVAL 5 MINUTE AS capture_due
FROM raw_orders
