-- Rows breaking each screening rule, per raw fact source.
SELECT 'orders' AS table_name, 'bad_timestamp' AS rule, count(*) FILTER (WHERE
    (order_purchase_timestamp IS NOT NULL AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL) OR
    (order_approved_at IS NOT NULL AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NULL) OR
    (order_delivered_carrier_date IS NOT NULL AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NULL) OR
    (order_delivered_customer_date IS NOT NULL AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NULL) OR
    (order_estimated_delivery_date IS NOT NULL AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NULL)) AS bad_rows
    FROM shop_orders
UNION ALL SELECT 'orders', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'unknown_status', count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN
    ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')) FROM shop_orders
UNION ALL SELECT 'items', 'bad_timestamp', count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND
    try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NULL) FROM shop_order_items
UNION ALL SELECT 'items', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM shop_order_items
UNION ALL SELECT 'items', 'negative_amount', count(*) FILTER (WHERE price IS NULL OR price < 0 OR freight_value IS NULL
    OR freight_value < 0) FROM shop_order_items
UNION ALL SELECT 'payments', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM shop_payments
UNION ALL SELECT 'payments', 'negative_amount', count(*) FILTER (WHERE payment_value IS NULL OR payment_value < 0) FROM shop_payments
UNION ALL SELECT 'reviews', 'bad_timestamp', count(*) FILTER (WHERE
    (review_creation_date IS NOT NULL AND try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NULL) OR
    (review_answer_timestamp IS NOT NULL AND try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL)) FROM shop_reviews
UNION ALL SELECT 'reviews', 'null_key', count(*) FILTER (WHERE review_id IS NULL) FROM shop_reviews
UNION ALL SELECT 'reviews', 'bad_score', count(*) FILTER (WHERE review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) FROM shop_reviews
UNION ALL SELECT 'deals', 'bad_timestamp', count(*) FILTER (WHERE won_date IS NOT NULL AND
    try_strptime(won_date, '%Y-%m-%d %H:%M:%S') IS NULL) FROM shop_closed_deals
UNION ALL SELECT 'deals', 'null_key', count(*) FILTER (WHERE mql_id IS NULL) FROM shop_closed_deals
