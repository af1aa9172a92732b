-- Raw customer cities ranked by customer count.
SELECT customer_city, count(*) AS customers, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM shop_customers WHERE customer_city IS NOT NULL GROUP BY customer_city
