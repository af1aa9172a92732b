-- Payments numbered by file position with boleto recoded to voucher.
SELECT position AS payment_id, order_id, payment_sequential,
       CASE WHEN payment_type = 'boleto' THEN 'voucher' ELSE payment_type END AS payment_type,
       payment_installments, payment_value
FROM shop_payments
