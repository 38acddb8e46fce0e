-- Share of each first-purchase cohort buying again n months later, to one decimal.
WITH done AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
              FROM shop_orders WHERE order_status = 'completed'),
coh AS (SELECT customer_id, MIN(m) AS cohort_month FROM done GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM coh GROUP BY cohort_month),
act AS (
  SELECT c.cohort_month,
         12 * (year(d.m) - year(c.cohort_month)) + month(d.m) - month(c.cohort_month) AS month_index,
         COUNT(DISTINCT d.customer_id) AS retained
  FROM done d JOIN coh c USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort_month, CAST(a.month_index AS INTEGER) AS month_index,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(a.retained AS BIGINT) AS retained_customers,
       CAST((2 * a.retained * 1000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 10 AS retention_pct
FROM act a JOIN sizes s USING (cohort_month)
