SELECT store_id, silent_from, silent_until, length // 1000000 AS silent_seconds,
    (SELECT count(*) FROM raw_orders
     WHERE store_id = gaps.store_id
        AND loaded_at >= silent_until AND loaded_at < silent_until + INTERVAL 1 HOUR) AS catch_up_rows
FROM (
    SELECT store_id, loaded_at AS silent_from,
        lead(loaded_at) OVER (PARTITION BY store_id ORDER BY loaded_at) AS silent_until,
        epoch_us(coalesce(silent_until, max(loaded_at) OVER ())) - epoch_us(loaded_at) AS length
    FROM raw_orders) AS gaps
WHERE length > 12 * 3600e6
