WITH RECURSIVE captured AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY etl_name ORDER BY scheduled_time, run_id) AS n
    FROM task_history
    WHERE task_name = 'capture' AND run_state = 'SUCCEEDED' AND rows_inserted > 0),
levels AS (
    SELECT etl_name, n, scheduled_time, rows_inserted AS buffered, 1 AS load_no FROM captured WHERE n = 1
    UNION ALL
    SELECT later.etl_name, later.n, later.scheduled_time,
        if(buffered > 500, 0, buffered) + rows_inserted, load_no + if(buffered > 500, 1, 0)
    FROM levels JOIN captured AS later ON later.etl_name = levels.etl_name AND later.n = levels.n + 1)
SELECT etl_name, load_no, count(*) AS captures, max(buffered) AS row_count,
    min(scheduled_time) AS first_captured_at, max(scheduled_time) FILTER (buffered > 500) AS due_at
FROM levels
GROUP BY ALL
