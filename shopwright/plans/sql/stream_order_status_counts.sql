-- Order rows per status, null status as its own group.
SELECT order_status, count(*) AS orders FROM shop_orders GROUP BY order_status
