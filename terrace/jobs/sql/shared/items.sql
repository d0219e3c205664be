-- The items of the order documents, typed.
SELECT * REPLACE (
    try_cast(regexp_extract(ts_received, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
        AS ts_received,
    try_cast(regexp_extract(order_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date,
    try_cast(round(try_cast(quantity AS DOUBLE)) AS BIGINT) AS quantity,
    try_cast(regexp_extract(price, '^[-+.\deE ]+$') AS DOUBLE) AS price)
FROM item_texts
