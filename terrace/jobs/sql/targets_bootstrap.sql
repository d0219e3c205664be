-- Uses: raw_targets AS raw, documents, day_texts, days
SELECT * EXCLUDE (raw_id, loaded_at, element_index) FROM days
