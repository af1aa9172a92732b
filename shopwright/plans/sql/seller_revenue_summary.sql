-- Per seller: orders, items, revenue, freight and mean score of reviews of its orders.
WITH t AS (SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items, sum(price) AS revenue,
                  sum(freight_value) AS freight FROM shop_order_items GROUP BY seller_id),
so AS (SELECT DISTINCT seller_id, order_id FROM shop_order_items),
s AS (SELECT so.seller_id, avg(r.review_score) AS mean_score
      FROM so JOIN shop_reviews r ON r.order_id = so.order_id GROUP BY so.seller_id)
SELECT t.seller_id, t.orders, t.items, t.revenue, t.freight, s.mean_score FROM t LEFT JOIN s USING (seller_id)
