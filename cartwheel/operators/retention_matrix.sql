-- Cohort retention pivoted to columns m0 .. m12.
WITH done AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
              FROM shop_orders WHERE order_status = 'completed'),
coh AS (SELECT customer_id, MIN(m) AS cohort_month FROM done GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM coh GROUP BY cohort_month),
act AS (
  SELECT c.cohort_month,
         12 * (year(d.m) - year(c.cohort_month)) + month(d.m) - month(c.cohort_month) AS k,
         COUNT(DISTINCT d.customer_id) AS retained
  FROM done d JOIN coh c USING (customer_id) GROUP BY 1, 2),
pct AS (
  SELECT a.cohort_month, a.k,
         CAST((2 * a.retained * 1000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 10 AS p
  FROM act a JOIN sizes s USING (cohort_month))
SELECT cohort_month,
       MAX(p) FILTER (WHERE k = 0) AS m0, MAX(p) FILTER (WHERE k = 1) AS m1,
       MAX(p) FILTER (WHERE k = 2) AS m2, MAX(p) FILTER (WHERE k = 3) AS m3,
       MAX(p) FILTER (WHERE k = 4) AS m4, MAX(p) FILTER (WHERE k = 5) AS m5,
       MAX(p) FILTER (WHERE k = 6) AS m6, MAX(p) FILTER (WHERE k = 7) AS m7,
       MAX(p) FILTER (WHERE k = 8) AS m8, MAX(p) FILTER (WHERE k = 9) AS m9,
       MAX(p) FILTER (WHERE k = 10) AS m10, MAX(p) FILTER (WHERE k = 11) AS m11,
       MAX(p) FILTER (WHERE k = 12) AS m12
FROM pct GROUP BY cohort_month
