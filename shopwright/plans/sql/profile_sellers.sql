-- Counts, repeated rows and distinct cities of the raw sellers.
SELECT NULL AS column_name, 'duplicate_rows' AS metric, NULL AS item, CAST((SELECT count(*) FROM shop_sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sellers)) AS DOUBLE) AS value
UNION ALL SELECT 'seller_id', 'non_null', NULL, count(seller_id) FROM shop_sellers
UNION ALL SELECT 'seller_zip_code_prefix', 'non_null', NULL, count(seller_zip_code_prefix) FROM shop_sellers
UNION ALL SELECT 'seller_city', 'non_null', NULL, count(seller_city) FROM shop_sellers
UNION ALL SELECT 'seller_state', 'non_null', NULL, count(seller_state) FROM shop_sellers
UNION ALL SELECT 'seller_city', 'distinct', NULL, count(*) FROM (SELECT DISTINCT seller_city FROM shop_sellers)
