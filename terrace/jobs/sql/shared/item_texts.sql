-- One row for each element of an order document's products, with its fields as text.
SELECT * EXCLUDE (head, element, cells),
    cells[1] AS id, cells[2] AS ts_received, cells[3] AS order_number, cells[4] AS order_date,
    cells[5] AS status, cells[6] AS customer_ref, cells[7] AS parent_id, cells[8] AS coupon,
    cells[9] AS sku, cells[10] AS quantity, cells[11] AS price
FROM (
    SELECT *, [
        if(json_type(cell) = 'DOUBLE', regexp_replace(cell ->> '$', '\.0$', ''), cell ->> '$')
        FOR cell IN list_concat(head, json_extract(element, ['$.sku', '$.quantity', '$.price']))
    ] AS cells
    FROM (
        SELECT * EXCLUDE (src, doc),
            json_extract(doc, ['$.id', '$.ts_received', '$.order_number', '$.date', '$.status',
                '$.customer_ref', '$.parent_id', '$.coupon']) AS head,
            (generate_subscripts(doc -> '$.products[*]', 1) - 1)::INTEGER AS item_index,
            unnest(doc -> '$.products[*]') AS element
        FROM documents))
