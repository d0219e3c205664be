-- Uses: raw_targets AS raw, documents, day_texts, days
SELECT raw_id, element_index, column_name, store_id, bad_value
FROM (
    SELECT raw_id, element_index, sent.store_id,
        if(typed.uploaded_at IS NULL, sent.uploaded_at, NULL) AS uploaded_at,
        if(typed.target_date IS NULL, sent.target_date, NULL) AS target_date,
        if(typed.target_year IS NULL, sent.target_year, NULL) AS target_year,
        if(typed.gross_revenue IS NULL, sent.gross_revenue, NULL) AS gross_revenue,
        if(typed.markup IS NULL, sent.markup, NULL) AS markup
    FROM day_texts AS sent JOIN days AS typed USING (raw_id, element_index))
UNPIVOT (bad_value FOR column_name IN (uploaded_at, target_date, target_year, gross_revenue, markup))
