-- Payments flagged outside the IQR fences of all payment values.
WITH q AS (SELECT quantile_cont(payment_value, 0.25) AS p25, quantile_cont(payment_value, 0.75) AS p75 FROM shop_payments)
SELECT position, order_id, payment_sequential, payment_value,
       coalesce(payment_value < p25 - 1.5 * (p75 - p25) OR payment_value > p75 + 1.5 * (p75 - p25), false) AS is_outlier
FROM shop_payments, q
