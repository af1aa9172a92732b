-- Translated products with missing measures filled by their medians over the survivors.
WITH cats AS (SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
              FROM (SELECT product_category_name, product_category_name_english FROM shop_categories
                    UNION ALL SELECT 'sin_categoria', 'NoCategory') GROUP BY 1),
t AS (SELECT p.product_id, c.product_category_name_english, p.product_weight_g, p.product_length_cm,
             p.product_height_cm, p.product_width_cm
      FROM shop_products p JOIN cats c ON c.product_category_name = coalesce(p.product_category_name, 'sin_categoria')),
m AS (SELECT median(product_weight_g) AS w, median(product_length_cm) AS l, median(product_height_cm) AS h,
             median(product_width_cm) AS wd FROM t)
SELECT product_id, product_category_name_english, CAST(coalesce(product_weight_g, w) AS DOUBLE) AS product_weight_g,
       CAST(coalesce(product_length_cm, l) AS DOUBLE) AS product_length_cm,
       CAST(coalesce(product_height_cm, h) AS DOUBLE) AS product_height_cm,
       CAST(coalesce(product_width_cm, wd) AS DOUBLE) AS product_width_cm
FROM t, m
