SELECT store_id, order_date, count(*) AS backfill_rows, count(*) FILTER (kept) AS incremental_rows,
    count(DISTINCT id) FILTER (NOT kept) AS superseded_orders,
    coalesce(sum(quantity * price), 0) AS backfill_revenue,
    coalesce(sum(quantity * price) FILTER (kept), 0) AS incremental_revenue
FROM (SELECT *, id IS NULL OR load_no = max(load_no) OVER (PARTITION BY id) AS kept FROM order_batches)
GROUP BY ALL
