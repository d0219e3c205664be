-- Uses: raw_orders AS raw, documents, item_texts
SELECT step_no, task, next_task,
    if(step_no < 5, (SELECT count(*) FROM raw), 0) AS buffer_rows,
    if(step_no IN (1, 2), items, NULL) AS normalized_rows,
    if(step_no IN (3, 4), items, NULL) AS transformed_rows,
    items AS history_rows,
    if(step_no < 5, (SELECT count(*) FROM stg_order_items),
        items + (SELECT count(*) FROM stg_order_items ANTI JOIN item_texts USING (id))) AS staging_rows,
    (step_no // 2)::BIGINT AS log_rows
FROM (VALUES
    (1, 'extract', 'extract_validation'), (2, 'extract_validation', 'transform'),
    (3, 'transform', 'transform_validation'), (4, 'transform_validation', 'load'), (5, 'load', 'end')
) AS steps(step_no, task, next_task), (SELECT count(*) AS items FROM item_texts)
