SELECT count(*) AS keyed_rows, count(DISTINCT (id, ts_received)) AS distinct_keys,
    count(DISTINCT id || ts_received) AS concatenated_keys
FROM stg_order_items
WHERE id IS NOT NULL AND ts_received IS NOT NULL
