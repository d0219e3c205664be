-- Uses: rule_checks
SELECT * EXCLUDE (row_no)
FROM (
    SELECT row_no, id, ts_received, store_id, order_number, order_date, status, customer_ref,
        parent_id, sku, quantity, price, load_no,
        string_agg(rule_id::VARCHAR, ',' ORDER BY rule_id) AS failed_rules
    FROM rule_checks
    WHERE suite = 'release' AND fits AND fails
    GROUP BY ALL)
