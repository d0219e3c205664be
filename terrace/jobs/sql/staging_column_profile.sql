WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, cell) AS copies,
        if(column_name IN ('store_id', 'quantity', 'price'), try_cast(cell AS DOUBLE), NULL) AS number,
        if(column_name IN ('ts_received', 'order_date'), try_cast(cell AS TIMESTAMP), NULL) AS moment
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time,
    (min(length(cell)) FILTER (number IS NULL AND moment IS NULL))::INTEGER AS min_length,
    (max(length(cell)) FILTER (number IS NULL AND moment IS NULL))::INTEGER AS max_length
FROM cells
GROUP BY ALL
