-- Uses: raw_orders AS raw, documents, timed_documents
SELECT * FROM (
    SELECT raw_id, store_id,
        CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN coalesce(doc ->> '$.id', '') = '' THEN 'no_id'
            WHEN raw_id NOT IN (SELECT raw_id FROM timed_documents) THEN 'bad_time'
            WHEN try_cast(regexp_extract(doc ->> '$.date', '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
                THEN 'bad_date'
            WHEN coalesce(json_array_length(doc, '$.products'), 0) = 0 THEN 'no_products'
            WHEN len([sku FOR sku IN json_extract_string(doc, '$.products[*].sku') IF sku <> ''])
                < json_array_length(doc, '$.products') THEN 'bad_item'
        END AS reason, src
    FROM documents)
WHERE reason IS NOT NULL
