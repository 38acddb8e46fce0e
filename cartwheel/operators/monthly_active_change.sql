-- Month-over-month change in distinct customers with completed orders.
WITH a AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(DISTINCT customer_id) AS active
  FROM shop_orders WHERE order_status = 'completed' GROUP BY 1),
l AS (SELECT month, active, LAG(active) OVER (ORDER BY month) AS prev FROM a)
SELECT month, CAST(active AS BIGINT) AS active_customers, CAST(prev AS BIGINT) AS prev_month_active,
       CAST(active - prev AS BIGINT) AS net_change,
       CAST(sign(active - prev) * ((2 * abs(active - prev) * 1000 + prev) // (2 * prev)) AS DOUBLE) / 10
         AS pct_change
FROM l
