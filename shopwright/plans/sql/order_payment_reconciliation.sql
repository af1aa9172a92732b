-- Orders whose payments differ from items' price plus freight by more than 0.01.
WITH i AS (SELECT order_id, sum(price + freight_value) AS t FROM shop_order_items GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS t FROM shop_payments GROUP BY order_id)
SELECT o.order_id, o.order_status, coalesce(i.t, 0.0) AS items_total, coalesce(p.t, 0.0) AS paid_total,
       coalesce(p.t, 0.0) - coalesce(i.t, 0.0) AS diff
FROM shop_orders o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
WHERE abs(coalesce(p.t, 0.0) - coalesce(i.t, 0.0)) > 0.01
