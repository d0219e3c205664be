-- Each batch row against each stored rule: whether the rule fits, checks the row and fails it.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM order_batches),
cells AS (
    SELECT *,
        CASE target_column
            WHEN 'id' THEN id WHEN 'ts_received' THEN ts_received::VARCHAR
            WHEN 'store_id' THEN store_id::VARCHAR WHEN 'order_number' THEN order_number
            WHEN 'order_date' THEN order_date::VARCHAR WHEN 'status' THEN status
            WHEN 'customer_ref' THEN customer_ref WHEN 'parent_id' THEN parent_id
            WHEN 'sku' THEN sku WHEN 'quantity' THEN quantity::VARCHAR
            WHEN 'price' THEN price::VARCHAR WHEN 'load_no' THEN load_no::VARCHAR
        END AS cell,
        target_column IN ('store_id', 'quantity', 'price', 'load_no') AS is_number,
        target_column IN ('id', 'order_number', 'status', 'customer_ref', 'parent_id', 'sku') AS is_text
    FROM numbered, validation_rules)
SELECT *,
    coalesce(CASE
        WHEN rule_kind IN ('not_null', 'unique')
            THEN is_number OR is_text OR target_column IN ('ts_received', 'order_date')
        WHEN rule_kind = 'between' THEN is_number
        WHEN rule_kind = 'in_set' THEN is_text AND allowed IS NOT NULL
        WHEN rule_kind = 'matches' THEN is_text AND regex_text IS NOT NULL
    END, false) AS fits,
    rule_kind = 'not_null' OR cell IS NOT NULL AS checks,
    checks AND CASE rule_kind
        WHEN 'not_null' THEN cell IS NULL
        WHEN 'unique' THEN count(*) OVER (PARTITION BY rule_id, load_no, cell) > 1
        WHEN 'between' THEN try_cast(cell AS DOUBLE)
            NOT BETWEEN coalesce(min_value, '-inf') AND coalesce(max_value, 'inf')
        WHEN 'in_set' THEN NOT list_contains(allowed, cell)
        WHEN 'matches' THEN NOT regexp_full_match(cell, regex_text)
    END AS fails
FROM cells
