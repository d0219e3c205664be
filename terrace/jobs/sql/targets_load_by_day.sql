-- Uses: raw_targets AS raw, documents, day_texts, days
SELECT *
FROM (
    SELECT *, NULL::DATE AS load_week FROM stg_targets
    UNION ALL
    SELECT * EXCLUDE (raw_id, loaded_at, element_index), date_trunc('week', loaded_at)::DATE FROM days)
QUALIFY target_date IS NULL
    OR rank() OVER (PARTITION BY store_id, target_date ORDER BY load_week DESC NULLS LAST) = 1
