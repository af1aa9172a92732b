-- Persons buying more than once, by the year of their first purchase.
WITH pp AS (
    SELECT c.customer_unique_id, min(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS first,
           count(DISTINCT o.order_id) AS orders
    FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id GROUP BY 1)
SELECT CAST(year(first) AS INTEGER) AS first_year, count(*) AS persons,
       count(*) FILTER (WHERE orders >= 2) AS repeat_persons,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM pp GROUP BY 1
