-- Review score distribution per English category, each review once per category it covers.
WITH cats AS (SELECT product_category_name, product_category_name_english FROM shop_categories
              UNION ALL SELECT 'sin_categoria', 'NoCategory'),
p AS (SELECT p.product_id, c.product_category_name_english
      FROM shop_products p JOIN cats c ON c.product_category_name = coalesce(p.product_category_name, 'sin_categoria')),
oc AS (SELECT DISTINCT i.order_id, p.product_category_name_english FROM shop_order_items i JOIN p USING (product_id))
SELECT oc.product_category_name_english, count(*) AS reviews, avg(r.review_score) AS mean_score,
       count(*) FILTER (WHERE r.review_score <= 2) / count(*) AS low_share
FROM shop_reviews r JOIN oc ON oc.order_id = r.order_id
GROUP BY 1
