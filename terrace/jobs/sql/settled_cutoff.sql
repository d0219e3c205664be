SELECT store_id, max(ts_received)::DATE - 1 AS store_cutoff,
    (SELECT max(ts_received)::DATE - 1 FROM stg_order_items) AS cutoff,
    (max(store_cutoff) OVER () - store_cutoff)::INTEGER AS days_behind
FROM stg_order_items
GROUP BY store_id
