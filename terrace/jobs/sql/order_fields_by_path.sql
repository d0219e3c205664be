-- Uses: raw_orders AS raw, documents
SELECT raw_id, doc ->> '$.id' AS id, doc ->> '/shipping/Carrier Name' AS carrier,
    doc ->> '/shipping/postal-code' AS postal_code,
    try_cast(doc ->> '/shipping/weight.kg' AS DOUBLE) AS weight_kg,
    doc ->> '$.products[0].sku' AS first_sku, doc ->> '$.products[0].options.size' AS first_size,
    doc ->> '$.note' AS note
FROM documents
