-- Uses: landed_records AS raw, documents, day_texts, days
WITH batch AS (SELECT * EXCLUDE (feed, line_no, element_index) FROM days WHERE feed = 'targets')
SELECT * FROM stg_targets ANTI JOIN batch USING (store_id, target_date)
UNION ALL BY NAME
SELECT * FROM batch
