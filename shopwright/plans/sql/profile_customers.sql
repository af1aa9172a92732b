-- Counts, repeats and city frequencies of the raw customers.
SELECT NULL AS column_name, 'duplicate_rows' AS metric, NULL AS item, CAST((SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS DOUBLE) AS value
UNION ALL SELECT 'customer_id', 'non_null', NULL, count(customer_id) FROM shop_customers
UNION ALL SELECT 'customer_unique_id', 'non_null', NULL, count(customer_unique_id) FROM shop_customers
UNION ALL SELECT 'customer_zip_code_prefix', 'non_null', NULL, count(customer_zip_code_prefix) FROM shop_customers
UNION ALL SELECT 'customer_city', 'non_null', NULL, count(customer_city) FROM shop_customers
UNION ALL SELECT 'customer_state', 'non_null', NULL, count(customer_state) FROM shop_customers
UNION ALL SELECT 'customer_id', 'nulls', NULL, count(*) - count(customer_id) FROM shop_customers
UNION ALL SELECT 'customer_unique_id', 'nulls', NULL, count(*) - count(customer_unique_id) FROM shop_customers
UNION ALL SELECT 'customer_zip_code_prefix', 'nulls', NULL, count(*) - count(customer_zip_code_prefix) FROM shop_customers
UNION ALL SELECT 'customer_city', 'nulls', NULL, count(*) - count(customer_city) FROM shop_customers
UNION ALL SELECT 'customer_state', 'nulls', NULL, count(*) - count(customer_state) FROM shop_customers
UNION ALL SELECT 'customer_id', 'duplicate_values', NULL, count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_customers)) FROM shop_customers
UNION ALL SELECT 'customer_unique_id', 'duplicate_values', NULL, count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_unique_id FROM shop_customers)) FROM shop_customers
UNION ALL SELECT 'customer_city', 'frequency', customer_city, count(*) FROM shop_customers WHERE customer_city IS NOT NULL GROUP BY customer_city
