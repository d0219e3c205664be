-- Uses: raw_targets AS raw, documents, day_texts, days
WITH rebuilt AS (SELECT *, loaded_at < '2024-07-22' AS is_live FROM days),
verdict AS (
    SELECT count(DISTINCT version) FILTER (is_live) = count(DISTINCT version)
        AND round(coalesce(sum(amount) FILTER (is_live), 0), 2) = round(coalesce(sum(amount), 0), 2)
        AS promoted
    FROM (
        SELECT is_live, store_id || '/' || target_date || '/' || uploaded_at AS version,
            gross_revenue::DECIMAL(28, 8) AS amount
        FROM rebuilt
        WHERE uploaded_at::DATE <= (SELECT max(uploaded_at)::DATE - 2 FROM rebuilt WHERE is_live)))
SELECT * EXCLUDE (raw_id, loaded_at, element_index, is_live)
FROM rebuilt, verdict
WHERE promoted OR is_live
