-- Uses: raw_orders AS raw, documents, item_texts, items
SELECT order_number, order_date, sku, quantity FROM items
