-- Items with freight strictly above 100, 300 and 400.
SELECT t.threshold, count(i.order_id) AS rows, count(DISTINCT i.order_id) AS orders, max(i.freight_value) AS max_freight
FROM (VALUES (100), (300), (400)) t(threshold)
LEFT JOIN shop_order_items i ON i.freight_value > t.threshold
GROUP BY t.threshold
