WITH cells AS (
    SELECT is_old, id, ts_received, sku,
        unnest(['store_id', 'order_number', 'order_date', 'status', 'customer_ref', 'parent_id',
            'quantity', 'price']) AS column_name,
        unnest([store_id::VARCHAR, order_number, order_date::VARCHAR, status, customer_ref,
            parent_id, quantity::VARCHAR, (price + 0)::VARCHAR]) AS cell
    FROM (
        SELECT *, true AS is_old FROM stg_order_items
        UNION ALL
        SELECT *, false FROM stg_order_items_backfill)),
sets AS (SELECT * EXCLUDE (cell), list_sort(list(DISTINCT cell)) AS members FROM cells GROUP BY ALL)
SELECT column_name, count(*) AS keys_compared,
    count(*) FILTER (live.members IS DISTINCT FROM rebuilt.members) AS keys_changed,
    count(*) FILTER (list_count(live.members) > 0 AND list_count(rebuilt.members) = 0) AS keys_emptied
FROM sets AS live JOIN sets AS rebuilt USING (id, ts_received, sku, column_name)
WHERE live.is_old AND NOT rebuilt.is_old
GROUP BY ALL
