SELECT id, ts_received, versions, max(status) AS status, count(*) AS item_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * price), 0) AS revenue
FROM (
    SELECT *, count(DISTINCT ts_received) OVER (PARTITION BY id) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (load_no) FROM order_batches WHERE id IS NOT NULL)
    QUALIFY ts_received = max(ts_received) OVER (PARTITION BY id))
GROUP BY ALL
