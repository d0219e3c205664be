SELECT etl_name, task_name, scheduled_time, run_state, error_message, count(*) OVER task AS runs,
    count(*) FILTER (run_state = 'FAILED') OVER task AS failures,
    count(*) FILTER (run_state = 'FAILED' AND later_successes = 0) OVER task AS failures_since_success,
    scheduled_time + INTERVAL 15 MINUTE < max(scheduled_time) OVER () AS stalled
FROM (
    SELECT *, row_number() OVER backwards AS age,
        count(*) FILTER (run_state = 'SUCCEEDED') OVER backwards AS later_successes
    FROM task_history
    WINDOW backwards AS (PARTITION BY etl_name, task_name ORDER BY scheduled_time DESC, run_id DESC))
WINDOW task AS (PARTITION BY etl_name, task_name)
QUALIFY age = 1
