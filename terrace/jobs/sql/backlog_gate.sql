-- Of the events of a name that is registered twice, the greatest is taken.
SELECT etl_name, count(*) AS buffered_rows, min(captured_at) AS oldest_captured_at, run_input
FROM etl_buffer
JOIN (SELECT etl_name, max(run_input) AS run_input FROM etl_registry GROUP BY ALL) USING (etl_name)
GROUP BY ALL
HAVING count(*) > 500
