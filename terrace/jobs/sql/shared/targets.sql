-- The latest staged revenue target of each store and day.
SELECT store_id, target_date AS report_date, gross_revenue AS target_revenue
FROM stg_targets
WHERE target_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, target_date
    ORDER BY uploaded_at DESC NULLS LAST, gross_revenue DESC NULLS LAST) = 1
