-- Uses: raw_orders AS raw, documents, timed_documents
SELECT store_id, ts_received::DATE AS received_date, count(*) AS document_count,
    count(*) FILTER (delay > 300) AS late_count,
    count(*) FILTER (loaded_at::DATE >= ts_received::DATE + 2) AS after_settled_count,
    max(delay) AS max_delay_seconds
FROM timed_documents
GROUP BY ALL
