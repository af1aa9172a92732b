-- Orders with parsed, repaired and second-rounded milestones.
WITH o AS (
    SELECT order_id, customer_id, order_status,
           strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS P,
           strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS A,
           strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS C,
           strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS D,
           strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS E
    FROM shop_orders),
g1 AS (SELECT epoch_us(A) - epoch_us(P) AS g, CAST(floor((epoch_us(A) - epoch_us(P)) / 86400000000.0) AS BIGINT) AS d
       FROM o WHERE A IS NOT NULL AND P IS NOT NULL),
q1 AS (SELECT quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.75) AS p75 FROM g1),
m1 AS (SELECT CAST(round_even(CAST(sum(CAST(g AS HUGEINT)) AS DOUBLE) / count(*), 0) AS BIGINT) AS m, count(*) AS kept,
              any_value(p25) AS p25, any_value(p75) AS p75
       FROM g1, q1 WHERE d BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)),
o1 AS (SELECT order_id, customer_id, order_status, P,
              CASE WHEN C < A THEN P + to_microseconds((SELECT m FROM m1)) ELSE A END AS A, C, D, E FROM o),
g2 AS (SELECT epoch_us(C) - epoch_us(A) AS g, CAST(floor((epoch_us(C) - epoch_us(A)) / 86400000000.0) AS BIGINT) AS d
       FROM o1 WHERE A IS NOT NULL AND C IS NOT NULL),
q2 AS (SELECT quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.75) AS p75 FROM g2),
m2 AS (SELECT CAST(round_even(CAST(sum(CAST(g AS HUGEINT)) AS DOUBLE) / count(*), 0) AS BIGINT) AS m, count(*) AS kept,
              any_value(p25) AS p25, any_value(p75) AS p75
       FROM g2, q2 WHERE d BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)),
o2 AS (SELECT order_id, customer_id, order_status, P, A,
              CASE WHEN C < A THEN A + to_microseconds((SELECT m FROM m2)) ELSE C END AS C, D, E FROM o1),
g3 AS (SELECT epoch_us(D) - epoch_us(C) AS g, CAST(floor((epoch_us(D) - epoch_us(C)) / 86400000000.0) AS BIGINT) AS d
       FROM o2 WHERE C IS NOT NULL AND D IS NOT NULL),
q3 AS (SELECT quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.75) AS p75 FROM g3),
m3 AS (SELECT CAST(round_even(CAST(sum(CAST(g AS HUGEINT)) AS DOUBLE) / count(*), 0) AS BIGINT) AS m, count(*) AS kept,
              any_value(p25) AS p25, any_value(p75) AS p75
       FROM g3, q3 WHERE d BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)),
o3 AS (SELECT order_id, customer_id, order_status, P, A, C,
              CASE WHEN D < C THEN C + to_microseconds((SELECT m FROM m3)) ELSE D END AS D, E FROM o2),
o4 AS (SELECT order_id, customer_id, order_status, P,
              CASE WHEN order_status = 'delivered' AND A IS NULL THEN P + to_microseconds((SELECT m FROM m1)) ELSE A END AS A,
              C, D, E FROM o3),
o5 AS (SELECT order_id, customer_id, order_status, P, A,
              CASE WHEN order_status = 'delivered' AND C IS NULL THEN A + to_microseconds((SELECT m FROM m2)) ELSE C END AS C,
              D, E FROM o4),
o6 AS (SELECT order_id, customer_id, order_status, P, A, C,
              CASE WHEN order_status = 'delivered' AND D IS NULL THEN C + to_microseconds((SELECT m FROM m3)) ELSE D END AS D,
              E FROM o5),
repaired AS (
    SELECT order_id, customer_id, order_status,
           make_timestamp((epoch_us(P) // 1000000 + CASE WHEN epoch_us(P) % 1000000 > 500000 THEN 1 WHEN epoch_us(P) % 1000000 < 500000 THEN 0 ELSE (epoch_us(P) // 1000000) % 2 END) * 1000000) AS order_purchase_timestamp,
           make_timestamp((epoch_us(A) // 1000000 + CASE WHEN epoch_us(A) % 1000000 > 500000 THEN 1 WHEN epoch_us(A) % 1000000 < 500000 THEN 0 ELSE (epoch_us(A) // 1000000) % 2 END) * 1000000) AS order_approved_at,
           make_timestamp((epoch_us(C) // 1000000 + CASE WHEN epoch_us(C) % 1000000 > 500000 THEN 1 WHEN epoch_us(C) % 1000000 < 500000 THEN 0 ELSE (epoch_us(C) // 1000000) % 2 END) * 1000000) AS order_delivered_carrier_date,
           make_timestamp((epoch_us(D) // 1000000 + CASE WHEN epoch_us(D) % 1000000 > 500000 THEN 1 WHEN epoch_us(D) % 1000000 < 500000 THEN 0 ELSE (epoch_us(D) // 1000000) % 2 END) * 1000000) AS order_delivered_customer_date,
           make_timestamp((epoch_us(E) // 1000000 + CASE WHEN epoch_us(E) % 1000000 > 500000 THEN 1 WHEN epoch_us(E) % 1000000 < 500000 THEN 0 ELSE (epoch_us(E) // 1000000) % 2 END) * 1000000) AS order_estimated_delivery_date
    FROM o6)
SELECT * FROM repaired
