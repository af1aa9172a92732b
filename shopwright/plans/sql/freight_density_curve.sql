-- Gaussian kernel density of item freight on 200 evenly spaced points, bandwidth s * n^(-1/5).
WITH s AS (SELECT count(freight_value) AS n, stddev_samp(freight_value) * pow(count(freight_value), -0.2) AS h,
                  min(freight_value) AS lo, max(freight_value) AS hi FROM shop_order_items),
g AS (SELECT CAST(i AS INTEGER) AS point,
             CASE WHEN i = 199 THEN hi + 3 * h ELSE (lo - 3 * h) + i * ((hi + 3 * h) - (lo - 3 * h)) / 199 END AS x
      FROM s, range(200) t(i))
SELECT g.point, g.x, sum(exp(-pow((g.x - v.freight_value) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g, s, shop_order_items v WHERE v.freight_value IS NOT NULL
GROUP BY g.point, g.x, s.n, s.h
