-- Daily revenue, running total and mean over the last seven sales days.
WITH d AS (
  SELECT o.order_date, SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) AS revenue
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'completed' GROUP BY o.order_date),
w AS (
  SELECT order_date, revenue,
         CAST(SUM(revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1000000
              AS HUGEINT) AS run_u,
         CAST(SUM(revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 1000000
              AS HUGEINT) AS win_u,
         COUNT(revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS win_n
  FROM d)
SELECT order_date, CAST(revenue AS DECIMAL(38,6)) AS revenue,
       CAST(CAST((2 * run_u + 10000) // 20000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS running_total_revenue,
       CAST(CAST((2 * win_u * 100 + win_n * 1000000) // (2 * win_n * 1000000) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS revenue_7d_moving_avg
FROM w
