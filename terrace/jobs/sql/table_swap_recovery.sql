SELECT phase, store_id, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    max(ts_received) AS newest_received, 0 AS leftover_tables
FROM stg_order_items_backfill, (VALUES ('recovered'), ('repeated')) AS phases(phase)
GROUP BY phase, store_id
