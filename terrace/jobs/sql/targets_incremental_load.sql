-- Uses: raw_targets AS raw, documents, day_texts, days
SELECT *, false AS from_batch FROM stg_targets ANTI JOIN days USING (aov)
UNION ALL
SELECT * EXCLUDE (raw_id, loaded_at, element_index), true FROM days
