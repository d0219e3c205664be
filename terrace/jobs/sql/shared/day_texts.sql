-- One row for each element of a target sheet's payload, with its fields as text.
SELECT * EXCLUDE (sent, element, cells),
    cells[1] AS uploaded_at, cells[2] AS target_date, cells[3] AS day_of_week,
    cells[4] AS target_month, cells[5] AS target_year, cells[6] AS gross_revenue,
    cells[7] AS shipped_orders, cells[8] AS markup, cells[9] AS first_time_buyers,
    cells[10] AS returning_buyers, cells[11] AS dr_media_budget, cells[12] AS aov,
    cells[13] AS omnicos, cells[14] AS online_cac
FROM (
    SELECT *, [
        if(json_type(cell) = 'DOUBLE', regexp_replace(cell ->> '$', '\.0$', ''), cell ->> '$')
        FOR cell IN list_prepend(sent, json_extract(element, [
            '/Date', '/Day of week', '/Month', '/Year', '/Gross Revenue', '/Shipped Orders',
            '/Markup', '/First-time Buyers', '/Returning Buyers', '/DR Media Budget', '/AOV',
            '/OmniCOS', '/Online CAC']))
    ] AS cells
    FROM (
        SELECT * EXCLUDE (src, doc), doc -> '$.ts_sent' AS sent,
            (generate_subscripts(doc -> '$.payload[*]', 1) - 1)::INTEGER AS element_index,
            unnest(doc -> '$.payload[*]') AS element
        FROM documents))
