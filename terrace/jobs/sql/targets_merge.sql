-- Uses: raw_targets AS raw, documents, day_texts, days, newest_days AS sent
SELECT store_id, target_date,
    if(raw_id IS NULL, staged.uploaded_at, sent.uploaded_at) AS uploaded_at,
    if(raw_id IS NULL, staged.gross_revenue, sent.gross_revenue) AS gross_revenue,
    if(raw_id IS NULL, staged.markup, sent.markup) AS markup, aov,
    CASE WHEN raw_id IS NULL THEN 'kept' WHEN staged.store_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM stg_targets AS staged FULL JOIN sent USING (store_id, target_date)
