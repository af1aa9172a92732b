-- Payment count and value per recoded payment type over the whole payment table.
SELECT CASE WHEN payment_type = 'boleto' THEN 'voucher' ELSE payment_type END AS payment_type,
       count(*) AS payments, sum(payment_value) AS value
FROM shop_payments GROUP BY 1
