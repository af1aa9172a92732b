-- Orders per number of item lines, with their mean item value.
SELECT CAST(lines AS INTEGER) AS lines, count(*) AS orders, avg(value) AS mean_value
FROM (SELECT order_id, count(*) AS lines, sum(price) AS value FROM shop_order_items GROUP BY order_id)
GROUP BY lines
