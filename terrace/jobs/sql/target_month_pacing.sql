-- Uses: stg_order_items AS items, sold, actuals, targets
WITH calendar AS (
    SELECT DISTINCT store_id, unnest(generate_series(
        date_trunc('month', report_date), last_day(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM targets)
SELECT store_id, report_date,
    sum(coalesce(actual_revenue, 0)) OVER (whole_month ORDER BY report_date) AS actual_to_date,
    sum(coalesce(target_revenue, 0)) OVER (whole_month ORDER BY report_date) AS target_to_date,
    sum(coalesce(target_revenue, 0)) OVER whole_month AS month_target,
    actual_to_date / nullif(target_to_date, 0) AS pace
FROM calendar
LEFT JOIN actuals USING (store_id, report_date)
LEFT JOIN targets USING (store_id, report_date)
WINDOW whole_month AS (PARTITION BY store_id, last_day(report_date))
