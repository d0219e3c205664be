-- Uses: raw_targets AS raw, documents, day_texts, days
SELECT store_id, target_date, (row_number() OVER uploads)::INTEGER AS revision_no, uploaded_at, raw_id,
    old_revenue, gross_revenue AS new_revenue, uploaded_at::DATE > target_date AS after_the_day
FROM (
    SELECT *, lag(gross_revenue) OVER (
        PARTITION BY store_id, target_date ORDER BY uploaded_at, raw_id, element_index) AS old_revenue
    FROM days
    WHERE uploaded_at IS NOT NULL AND target_date IS NOT NULL AND gross_revenue IS NOT NULL)
WHERE old_revenue <> gross_revenue
WINDOW uploads AS (PARTITION BY store_id, target_date ORDER BY uploaded_at, raw_id, element_index)
