SELECT run_id, etl_name, scheduled_time, rows_inserted
FROM task_history AS captured
WHERE task_name = 'capture' AND run_state = 'SUCCEEDED'
    AND scheduled_time + INTERVAL 5 MINUTE <= (SELECT max(scheduled_time) FROM task_history)
    AND NOT EXISTS (
        SELECT 1 FROM task_history
        WHERE task_name = 'trigger' AND run_state = 'SUCCEEDED' AND etl_name = captured.etl_name
            AND scheduled_time >= captured.scheduled_time
            AND scheduled_time < captured.scheduled_time + INTERVAL 5 MINUTE)
