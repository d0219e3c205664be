-- Uses: raw_orders AS raw, documents
WITH RECURSIVE products AS (
    SELECT raw_id, id, item_index, product ->> '$.sku' AS bundle_sku, '' AS position, product,
        round(try_cast(product ->> '$.quantity' AS DOUBLE))::BIGINT AS units
    FROM (
        SELECT raw_id, doc ->> '$.id' AS id, unnest(doc -> '$.products[*]') AS product,
            (generate_subscripts(doc -> '$.products[*]', 1) - 1)::INTEGER AS item_index
        FROM documents)
    UNION ALL
    SELECT raw_id, id, item_index, bundle_sku, position || '/' || (n - 1), part,
        units * round(try_cast(part ->> '$.quantity' AS DOUBLE))::BIGINT
    FROM (
        SELECT *, unnest(product -> '$.bundle[*]') AS part,
            generate_subscripts(product -> '$.bundle[*]', 1) AS n
        FROM products))
SELECT raw_id, id, item_index, bundle_sku, position, product ->> '$.sku' AS sku, units
FROM products
WHERE position <> '' AND coalesce(json_array_length(product, '$.bundle'), 0) = 0
