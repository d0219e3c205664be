-- Uses: both_feeds AS raw, documents
SELECT feed, store_id, loaded_at::DATE AS loaded_date, count(*) AS raw_rows,
    count(*) - count(doc) AS unreadable,
    count(doc) FILTER (len(elements) = 0) AS without_elements,
    count(*) FILTER (len(elements) > 0) AS flattened,
    sum(len(elements))::BIGINT AS history_rows,
    sum(len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']))::BIGINT AS odd_elements,
    max(len(elements)) AS longest_array
FROM (
    SELECT *, coalesce(if(feed = 'orders', json_extract(doc, '$.products[*]'),
        json_extract(doc, '$.payload[*]')), []) AS elements
    FROM documents)
GROUP BY ALL
