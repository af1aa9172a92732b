-- Monthly share of canceled or unavailable orders and their item value.
WITH v AS (SELECT order_id, sum(price) AS value FROM shop_order_items GROUP BY order_id)
SELECT CAST(date_trunc('month', strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
       count(*) AS orders,
       count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS unfulfilled,
       count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) / count(*) AS share,
       coalesce(sum(v.value) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')), 0.0) AS unfulfilled_value
FROM shop_orders o LEFT JOIN v ON v.order_id = o.order_id
GROUP BY 1
