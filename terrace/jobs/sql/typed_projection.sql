-- Uses: raw_targets AS raw, documents, day_texts, days
SELECT raw_id, element_index, * EXCLUDE (raw_id, element_index, loaded_at)
FROM days
WHERE raw_id NOT IN (
    SELECT raw_id
    FROM day_texts AS sent JOIN days AS typed USING (raw_id, element_index)
    WHERE sent.uploaded_at IS NOT NULL AND typed.uploaded_at IS NULL
        OR sent.target_date IS NOT NULL AND typed.target_date IS NULL
        OR sent.target_year IS NOT NULL AND typed.target_year IS NULL
        OR sent.gross_revenue IS NOT NULL AND typed.gross_revenue IS NULL
        OR sent.markup IS NOT NULL AND typed.markup IS NULL)
