-- Exact medians of the four product measures over all raw products.
SELECT 'product_weight_g' AS measure, median(product_weight_g) AS median, count(product_weight_g) AS non_null FROM shop_products
UNION ALL SELECT 'product_length_cm', median(product_length_cm), count(product_length_cm) FROM shop_products
UNION ALL SELECT 'product_height_cm', median(product_height_cm), count(product_height_cm) FROM shop_products
UNION ALL SELECT 'product_width_cm', median(product_width_cm), count(product_width_cm) FROM shop_products
