-- Uses: raw_targets AS raw, documents, day_texts
SELECT raw_id, element_index, * EXCLUDE (raw_id, element_index, loaded_at) FROM day_texts
