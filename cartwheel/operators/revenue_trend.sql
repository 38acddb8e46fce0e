-- Dashboard: completed revenue per day with the mean over this and six earlier sales days.
WITH li AS (
  SELECT order_id,
         CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
              // 20000 AS DECIMAL(38,0)) * 0.01 AS line_revenue
  FROM order_items),
per AS (SELECT order_id, SUM(line_revenue) AS rev FROM li GROUP BY order_id),
fct AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.payment_method, COALESCE(p.rev, 0) AS order_revenue
  FROM shop_orders o LEFT JOIN per p ON p.order_id = o.order_id
  WHERE o.order_status = 'completed'),
d AS (SELECT order_date AS period, SUM(order_revenue) AS revenue FROM fct GROUP BY order_date),
w AS (
  SELECT period, revenue,
         CAST(SUM(revenue) OVER (ORDER BY period ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS u,
         COUNT(revenue) OVER (ORDER BY period ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS k
  FROM d)
SELECT period, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(CAST((2 * u * 100 + k * 100) // (2 * k * 100) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS moving_avg
FROM w
