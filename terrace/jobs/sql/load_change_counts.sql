-- Uses: all_items
-- For each load, staging is worked out as it stood just before that load.
WITH before AS (
    SELECT loads.load_no, id, ts_received
    FROM (SELECT DISTINCT load_no FROM order_batches) AS loads
    JOIN all_items AS earlier ON coalesce(earlier.load_no < loads.load_no, true)
    QUALIFY id IS NULL
        OR rank() OVER (PARTITION BY loads.load_no, id ORDER BY earlier.load_no DESC NULLS LAST) = 1),
staged AS (SELECT load_no, id, count(*) AS n, max(ts_received) AS newest FROM before GROUP BY ALL),
sent AS (SELECT load_no, id, count(*) AS n, max(ts_received) AS newest FROM order_batches GROUP BY ALL)
SELECT load_no, coalesce(sum(staged.n) FILTER (sent.n > 0), 0)::BIGINT AS rows_deleted,
    sum(sent.n)::BIGINT AS rows_inserted, sum(coalesce(sent.n, staged.n))::BIGINT AS staging_rows,
    count(sent.id) FILTER (staged.n IS NULL) AS new_orders,
    count(sent.id) FILTER (staged.n > 0) AS replaced_orders,
    count(*) FILTER (sent.newest < staged.newest) AS stale_orders
FROM sent FULL JOIN staged USING (load_no, id)
GROUP BY load_no
