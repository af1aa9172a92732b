-- Categories numbered by file position, then the unknown member.
SELECT position AS product_name_id, product_category_name, product_category_name_english FROM shop_categories
UNION ALL SELECT (SELECT count(*) FROM shop_categories), 'sin_categoria', 'NoCategory'
