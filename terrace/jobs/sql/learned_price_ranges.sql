WITH sorted AS (
    SELECT sku, grouping(sku) = 1 AS overall, list(price ORDER BY price) AS prices, count(*) AS n
    FROM stg_order_items
    WHERE isfinite(price)
    GROUP BY ROLLUP (sku)),
ranges AS (SELECT sku, overall, n, prices[(n + 3) // 4] AS q1, prices[(3 * n + 3) // 4] AS q3 FROM sorted)
SELECT sku, own_range, q1, q3, count(price) AS checked,
    count(*) FILTER (price < q1 - 3 * (q3 - q1) - 0.001) AS too_low,
    count(*) FILTER (price > q3 + 3 * (q3 - q1) + 0.001) AS too_high
FROM (
    SELECT batch.sku, if(isfinite(price), price, NULL) AS price, own.sku IS NOT NULL AS own_range,
        coalesce(own.q1, (SELECT q1 FROM ranges WHERE overall)) AS q1,
        coalesce(own.q3, (SELECT q3 FROM ranges WHERE overall)) AS q3
    FROM order_batches AS batch LEFT JOIN ranges AS own ON own.sku = batch.sku AND own.n >= 20
    WHERE batch.sku IS NOT NULL)
GROUP BY sku, own_range, q1, q3
