-- The newest uploaded row of each store and day.
SELECT store_id, target_date, uploaded_at, gross_revenue, markup, raw_id
FROM days
WHERE target_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, target_date
    ORDER BY uploaded_at DESC NULLS LAST, raw_id DESC, element_index DESC) = 1
