-- The revenue of each store and day with sales.
SELECT store_id, order_date AS report_date, coalesce(sum(quantity * price), 0) AS actual_revenue
FROM sold
GROUP BY ALL
