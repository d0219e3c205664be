-- Uses: order_batches AS items, sold, actuals, targets
SELECT store_id, report_date AS order_date, actual_revenue, target_revenue,
    actual_revenue / nullif(target_revenue, 0) AS attainment
FROM actuals LEFT JOIN targets USING (store_id, report_date)
