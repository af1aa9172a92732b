-- Reviews whose non-null order matches no order.
SELECT position, review_id, order_id, review_score FROM shop_reviews r
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)
