-- Uses: stg_order_items AS items, sold
SELECT store_id, order_date, coalesce(sum(quantity * price), 0) AS gross_revenue,
    count(DISTINCT id) AS order_count,
    count(DISTINCT id) FILTER (lower(trim(status, ' ')) IN ('shipped', 'delivered', 'returned'))
        AS shipped_orders,
    gross_revenue / order_count AS aov,
    count(DISTINCT customer_ref) FILTER (order_date = first_date) AS first_time_buyers,
    count(DISTINCT customer_ref) FILTER (order_date > first_date) AS returning_buyers
FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_ref) AS first_date FROM sold)
GROUP BY store_id, order_date
