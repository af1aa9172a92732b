-- Monthly first-purchase cohorts and how many of their persons buy in each later month.
WITH m AS (
    SELECT DISTINCT c.customer_unique_id AS person,
           CAST(date_trunc('month', strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month
    FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id),
f AS (SELECT person, min(month) AS cohort FROM m GROUP BY person),
a AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_after, count(*) AS active
      FROM m JOIN f USING (person) GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT a.cohort, a.months_after, a.active, s.cohort_size, a.active / s.cohort_size AS retention
FROM a JOIN s USING (cohort)
