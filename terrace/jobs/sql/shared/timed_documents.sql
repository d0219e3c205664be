-- The order documents that have a real ts_received, with their delay in seconds.
SELECT *, floor((epoch_us(loaded_at) - epoch_us(ts_received)) / 1e6)::BIGINT AS delay
FROM (
    SELECT *, try_cast(regexp_extract(doc ->> '$.ts_received',
        '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS ts_received
    FROM documents)
WHERE ts_received IS NOT NULL
