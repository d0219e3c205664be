WITH versions AS (
    SELECT store_id, id, ts_received, coalesce(max(lower(trim(status, ' '))), 'unknown') AS status
    FROM order_batches
    WHERE id IS NOT NULL
    GROUP BY store_id, id, ts_received)
SELECT snapshot_date, store_id, status, count(*) AS order_count,
    count(*) FILTER (ts_received::DATE = snapshot_date) AS updated_orders
FROM (
    SELECT *
    FROM (SELECT DATE '2024-06-01' + n::INTEGER AS snapshot_date FROM range(30) AS offsets(n))
    JOIN versions ON ts_received::DATE <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, store_id, id ORDER BY ts_received DESC) = 1)
GROUP BY snapshot_date, store_id, status
