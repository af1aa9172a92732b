-- Count, value and installments per payment type after recoding boleto to voucher.
WITH p AS (SELECT CASE WHEN payment_type = 'boleto' THEN 'voucher' ELSE payment_type END AS payment_type,
                  order_id, payment_value, payment_installments FROM shop_payments)
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_value) AS value,
       avg(payment_installments) AS mean_installments,
       sum(payment_value) / (SELECT sum(payment_value) FROM p) AS share_of_value
FROM p GROUP BY payment_type
