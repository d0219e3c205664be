-- Uses: all_items
SELECT *,
    coalesce(load_no < 5, true)
        AND EXISTS (SELECT 1 FROM order_batches WHERE load_no = 5 AND id = others.id) AS restored
FROM all_items AS others
WHERE load_no IS DISTINCT FROM 5
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY load_no DESC NULLS LAST) = 1
