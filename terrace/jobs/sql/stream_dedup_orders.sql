-- Uses: raw_orders AS raw, documents, timed_documents
-- Among the deliveries that arrive in one batch, the one with the least raw_id is passed on.
SELECT doc ->> '$.id' AS id, ts_received, min(raw_id) AS raw_id
FROM timed_documents
WHERE id IS NOT NULL
GROUP BY ALL
