-- Items numbered by file position with parsed shipping limit and freight as percent of price.
SELECT position AS orderitem_id, order_id, product_id, seller_id,
       strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date, order_item_id AS quantity,
       price, freight_value, CASE WHEN price <> 0 THEN freight_value * 100 / price END AS percentagePF
FROM shop_order_items
