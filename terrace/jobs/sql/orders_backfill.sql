-- Uses: raw_orders AS raw, documents, item_texts, items
WITH rebuilt AS (SELECT *, loaded_at < '2024-07-22' AS is_live FROM items),
verdict AS (
    SELECT count(DISTINCT version) FILTER (is_live) = count(DISTINCT version)
        AND round(coalesce(sum(amount) FILTER (is_live), 0), 2) = round(coalesce(sum(amount), 0), 2)
        AS promoted
    FROM (
        SELECT is_live, ts_received || '/' || id AS version,
            (quantity * price)::DECIMAL(28, 8) AS amount
        FROM rebuilt
        WHERE ts_received::DATE <= (SELECT max(ts_received)::DATE - 2 FROM rebuilt WHERE is_live)))
SELECT id, ts_received, store_id, order_number, order_date, status, customer_ref, parent_id, sku,
    quantity, price, if(promoted, coupon, NULL) AS coupon, promoted
FROM rebuilt, verdict
WHERE promoted OR is_live
