-- Days between consecutive completed orders per customer segment: count, mean, exact median and 90th percentile, shares above 45 and 90 days.
WITH s AS (
  SELECT customer_id, order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
  FROM shop_orders WHERE order_status = 'completed'),
g AS (SELECT c.customer_segment AS seg, s.gap FROM s LEFT JOIN customers c ON c.customer_id = s.customer_id
      WHERE s.gap IS NOT NULL),
r AS (SELECT seg, gap, ROW_NUMBER() OVER (PARTITION BY seg ORDER BY gap) AS rn, COUNT(*) OVER (PARTITION BY seg) AS n FROM g)
SELECT seg AS customer_segment, CAST(MAX(n) AS BIGINT) AS gaps,
       CAST(CAST((2 * SUM(gap) * 100 + MAX(n)) // (2 * MAX(n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_gap_days,
       CAST(MAX(gap) FILTER (WHERE rn = CAST(ceil(n * 0.5) AS BIGINT)) AS INTEGER) AS median_gap_days,
       CAST(MAX(gap) FILTER (WHERE rn = CAST(ceil(n * 0.9) AS BIGINT)) AS INTEGER) AS p90_gap_days,
       CAST((2 * COUNT(*) FILTER (WHERE gap > 45) * 1000 + MAX(n)) // (2 * MAX(n)) AS DOUBLE) / 10 AS pct_over_at_risk_days,
       CAST((2 * COUNT(*) FILTER (WHERE gap > 90) * 1000 + MAX(n)) // (2 * MAX(n)) AS DOUBLE) / 10 AS pct_over_churn_days
FROM r GROUP BY seg
