-- The days of the target sheets, typed.
SELECT * REPLACE (
    try_cast(regexp_extract(uploaded_at, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
        AS uploaded_at,
    try_cast(regexp_extract(target_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS target_date,
    try_cast(round(try_cast(target_year AS DOUBLE)) AS BIGINT) AS target_year,
    try_cast(regexp_extract(gross_revenue, '^[-+.\deE ]+$') AS DOUBLE) AS gross_revenue,
    try_cast(regexp_extract(markup, '^[-+.\deE ]+$') AS DOUBLE) AS markup)
FROM day_texts
