-- The ten sellers with the highest item revenue per purchase month, ties kept.
WITH r AS (
    SELECT CAST(date_trunc('month', strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
           i.seller_id, sum(i.price) AS revenue
    FROM shop_order_items i JOIN shop_orders o ON o.order_id = i.order_id GROUP BY 1, 2)
SELECT month, seller_id, revenue, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS rank FROM r) WHERE rank <= 10
