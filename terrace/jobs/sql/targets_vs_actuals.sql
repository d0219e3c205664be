-- Uses: stg_order_items AS items, sold, actuals, targets
SELECT store_id, report_date, target_revenue, coalesce(actual_revenue, 0) AS actual_revenue,
    coalesce(actual_revenue, 0) / nullif(target_revenue, 0) AS attainment
FROM actuals FULL JOIN targets USING (store_id, report_date)
