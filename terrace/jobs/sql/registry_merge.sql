WITH events AS (
    SELECT DISTINCT etl_name,
        '{"stage": "prod", "env": "aws", "task": "extract", "mode": "nobackfill", "lambdaName": '
            || to_json('prod-' || etl_name || '-lambda')::VARCHAR
            || ', "hasExtraction": true, "kwarg": "null", "data": {}}' AS event
    FROM task_history)
SELECT etl_name, coalesce(event, run_input) AS run_input,
    CASE WHEN event IS NULL THEN 'kept' WHEN etl_registry.etl_name IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM etl_registry FULL JOIN events USING (etl_name)
