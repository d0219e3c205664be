-- Uses: all_items
SELECT * FROM all_items
