SELECT *
FROM order_batches, (SELECT max(ts_received)::DATE - 1 AS cutoff FROM order_batches)
WHERE ts_received::DATE < cutoff
