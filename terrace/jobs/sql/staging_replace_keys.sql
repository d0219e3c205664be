-- Uses: all_items
SELECT * FROM all_items
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY load_no DESC NULLS LAST) = 1
