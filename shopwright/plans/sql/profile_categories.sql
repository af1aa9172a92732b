-- Missing values and repeated rows of the category list.
SELECT NULL AS column_name, 'duplicate_rows' AS metric, NULL AS item, CAST((SELECT count(*) FROM shop_categories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_categories)) AS DOUBLE) AS value
UNION ALL SELECT 'product_category_name', 'nulls', NULL, count(*) - count(product_category_name) FROM shop_categories
UNION ALL SELECT 'product_category_name_english', 'nulls', NULL, count(*) - count(product_category_name_english) FROM shop_categories
