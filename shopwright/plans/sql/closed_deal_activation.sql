-- For each won deal, the seller's first sale and the days from the win to it.
WITH f AS (
    SELECT i.seller_id, min(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS first_sale
    FROM shop_order_items i JOIN shop_orders o ON o.order_id = i.order_id GROUP BY i.seller_id),
d AS (SELECT mql_id, seller_id, strptime(won_date, '%Y-%m-%d %H:%M:%S') AS won_date FROM shop_closed_deals)
SELECT d.mql_id, d.seller_id, d.won_date, f.first_sale,
       CAST(floor((epoch_us(f.first_sale) - epoch_us(d.won_date)) / 86400000000.0) AS INTEGER) AS days_to_first_sale,
       coalesce(floor((epoch_us(f.first_sale) - epoch_us(d.won_date)) / 86400000000.0) BETWEEN 0 AND 90, false) AS sold_within_90
FROM d LEFT JOIN f USING (seller_id)
