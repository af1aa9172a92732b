-- Recency, frequency and monetary value per person, with fifths of the ranking by each.
WITH paid AS (SELECT order_id, sum(payment_value) AS value FROM shop_payments GROUP BY order_id),
last AS (SELECT max(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) + INTERVAL 1 DAY AS t FROM shop_orders),
person AS (SELECT customer_unique_id, max(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS latest,
                  count(DISTINCT order_id) AS frequency, coalesce(sum(value), 0) AS monetary
           FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN paid USING (order_id) GROUP BY customer_unique_id),
p AS (SELECT customer_unique_id, CAST(floor((epoch_us(t) - epoch_us(latest)) / 86400000000) AS INT) AS recency_days, frequency, monetary FROM person, last)
SELECT *, CAST(1 + 5 * (row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) - 1) // count(*) OVER () AS INT) AS r_score,
       CAST(1 + 5 * (row_number() OVER (ORDER BY frequency, customer_unique_id) - 1) // count(*) OVER () AS INT) AS f_score,
       CAST(1 + 5 * (row_number() OVER (ORDER BY monetary, customer_unique_id) - 1) // count(*) OVER () AS INT) AS m_score FROM p
