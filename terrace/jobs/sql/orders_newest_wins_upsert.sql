-- Uses: all_items
SELECT * FROM all_items
QUALIFY id IS NULL
    OR count(load_no) OVER (PARTITION BY id) = 0
    OR rank() OVER (PARTITION BY id ORDER BY ts_received DESC NULLS LAST, load_no DESC NULLS LAST) = 1
