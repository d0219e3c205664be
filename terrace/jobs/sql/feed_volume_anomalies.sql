SELECT *,
    CASE WHEN row_count - expected_rows > 4 * sqrt(expected_rows) THEN 'high'
        WHEN expected_rows - row_count > 4 * sqrt(expected_rows) THEN 'low' ELSE 'normal' END AS verdict
FROM (
    SELECT store_id, loaded_date, coalesce(n, 0) AS row_count,
        store_rows * day_rows / (SELECT count(*) FROM raw_orders) AS expected_rows
    FROM (SELECT store_id, count(*) AS store_rows FROM raw_orders GROUP BY ALL)
    CROSS JOIN (SELECT loaded_at::DATE AS loaded_date, count(*) AS day_rows FROM raw_orders GROUP BY ALL)
    LEFT JOIN (SELECT store_id, loaded_at::DATE AS loaded_date, count(*) AS n FROM raw_orders GROUP BY ALL)
        USING (store_id, loaded_date))
