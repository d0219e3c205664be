-- Uses: settled
WITH verdict AS (
    SELECT count(DISTINCT ts_received || '/' || id) FILTER (is_old)
            = count(DISTINCT ts_received || '/' || id) FILTER (NOT is_old)
        AND coalesce(sum(if(is_old, cents, -cents)), 0) = 0 AS promoted
    FROM settled)
SELECT store_id, count(*) AS row_count, count(DISTINCT id) AS order_count,
    max(ts_received) AS newest_received, promoted
FROM (
    SELECT * FROM stg_order_items, verdict WHERE NOT promoted
    UNION ALL
    SELECT * FROM stg_order_items_backfill, verdict WHERE promoted)
GROUP BY ALL
