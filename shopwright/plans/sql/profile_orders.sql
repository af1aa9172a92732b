-- Long-format profile of the raw orders.
SELECT NULL AS column_name, 'rows' AS metric, NULL AS item, CAST(count(*) AS DOUBLE) AS value FROM shop_orders
UNION ALL SELECT NULL, 'columns', NULL, 8.0
UNION ALL SELECT NULL, 'duplicate_rows', NULL, CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS DOUBLE)
UNION ALL SELECT column_name, metric, NULL, CAST(value AS DOUBLE) FROM (
    UNPIVOT (SELECT count(order_id) AS order_id, count(customer_id) AS customer_id, count(order_status) AS order_status,
                    count(order_purchase_timestamp) AS order_purchase_timestamp, count(order_approved_at) AS order_approved_at,
                    count(order_delivered_carrier_date) AS order_delivered_carrier_date,
                    count(order_delivered_customer_date) AS order_delivered_customer_date,
                    count(order_estimated_delivery_date) AS order_estimated_delivery_date FROM shop_orders)
    ON COLUMNS(*) INTO NAME column_name VALUE value) t, (SELECT 'non_null' AS metric)
UNION ALL SELECT column_name, 'nulls', NULL, CAST((SELECT count(*) FROM shop_orders) - value AS DOUBLE) FROM (
    UNPIVOT (SELECT count(order_id) AS order_id, count(customer_id) AS customer_id, count(order_status) AS order_status,
                    count(order_purchase_timestamp) AS order_purchase_timestamp, count(order_approved_at) AS order_approved_at,
                    count(order_delivered_carrier_date) AS order_delivered_carrier_date,
                    count(order_delivered_customer_date) AS order_delivered_customer_date,
                    count(order_estimated_delivery_date) AS order_estimated_delivery_date FROM shop_orders)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
UNION ALL SELECT 'order_status', 'frequency', order_status, CAST(count(*) AS DOUBLE) FROM shop_orders
    WHERE order_status IS NOT NULL GROUP BY order_status
