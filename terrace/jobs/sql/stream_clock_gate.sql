-- Uses: etl_buffer AS raw, documents
WITH RECURSIVE ticks AS MATERIALIZED (
    SELECT etl_name, tick, count(*) AS arrived, etl_name IN (SELECT etl_name FROM etl_registry) AS registered,
        coalesce(sum(json_array_length(doc, '$.payload')), 0) AS elements,
        row_number() OVER (PARTITION BY etl_name ORDER BY tick) AS n
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, captured_at + INTERVAL 299999999 MICROSECOND) AS tick
        FROM documents)
    GROUP BY etl_name, tick),
levels AS (
    SELECT *, arrived AS buffered, 1 AS load_no, registered AND arrived > 500 AS due FROM ticks WHERE n = 1
    UNION ALL
    SELECT later.*, if(due, 0, buffered) + later.arrived, load_no + if(due, 1, 0),
        later.registered AND if(due, 0, buffered) + later.arrived > 500
    FROM levels JOIN ticks AS later ON later.etl_name = levels.etl_name AND later.n = levels.n + 1)
SELECT etl_name, load_no, max(tick) FILTER (due) AS due_at, max(buffered) AS buffer_rows,
    if(bool_or(due), sum(elements), 0)::BIGINT AS history_rows
FROM levels
GROUP BY ALL
