WITH versions AS (
    SELECT id, ts_received, coalesce(max(lower(trim(status, ' '))), 'unknown') AS status
    FROM order_batches
    WHERE id IS NOT NULL AND ts_received IS NOT NULL
    GROUP BY id, ts_received),
periods AS (
    SELECT id, status, min(ts_received) AS valid_from, count(*) AS versions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_received)
            - row_number() OVER (PARTITION BY id, status ORDER BY ts_received) AS period
        FROM versions)
    GROUP BY id, status, period)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
    status, versions, valid_to IS NULL AS is_current
FROM periods
