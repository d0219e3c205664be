-- Uses: all_items
SELECT layer, load_no, count(*) AS row_count, count(*) - count(id) AS null_id_rows,
    count(DISTINCT id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (
    SELECT 'history' AS layer, * FROM order_batches
    UNION ALL
    SELECT 'staging', * FROM all_items
    QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY load_no DESC NULLS LAST) = 1)
GROUP BY ALL
