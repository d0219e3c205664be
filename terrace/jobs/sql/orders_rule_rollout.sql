-- Uses: raw_orders AS raw, documents, item_texts
SELECT raw_id, item_index, id,
    translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status,
    date_trunc('week', loaded_at)::DATE AS load_week,
    if(loaded_at < '2024-07-22', 'backfill', 'incremental') AS origin
FROM item_texts
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY load_week DESC) = 1
