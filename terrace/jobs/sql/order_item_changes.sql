WITH items AS (
    SELECT DISTINCT * FROM order_batches
    WHERE id IS NOT NULL AND ts_received IS NOT NULL
    QUALIFY load_no = max(load_no) OVER (PARTITION BY id, ts_received)),
amounts AS (
    SELECT id, ts_received AS received, sku, sum(coalesce(quantity, 0))::BIGINT AS amount
    FROM items
    WHERE sku IS NOT NULL
    GROUP BY ALL),
steps AS (
    SELECT *, lag(ts_received) OVER (PARTITION BY id ORDER BY ts_received) AS previous_received
    FROM (SELECT DISTINCT id, ts_received FROM items)
    QUALIFY previous_received IS NOT NULL)
SELECT id, ts_received, sku, previous_received,
    CASE WHEN was.amount IS NULL THEN 'added' WHEN now.amount IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    was.amount AS old_quantity, now.amount AS new_quantity
FROM (SELECT * FROM steps JOIN amounts USING (id) WHERE received = previous_received) AS was
FULL JOIN (SELECT * FROM steps JOIN amounts USING (id) WHERE received = ts_received) AS now
    USING (id, ts_received, sku, previous_received)
WHERE was.amount IS DISTINCT FROM now.amount
