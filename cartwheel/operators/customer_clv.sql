-- Gold lifetime-value mart over completed order facts.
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
c AS (
  SELECT customer_id, SUM(order_revenue) AS r, COUNT(order_id) AS n,
         MAX(order_date) - MIN(order_date) AS span
  FROM fct GROUP BY customer_id),
v AS (
  SELECT customer_id, CAST(r AS DECIMAL(38,2)) AS total_revenue, CAST(n AS BIGINT) AS total_orders,
         CAST(CAST((2 * CAST(r * 100 AS HUGEINT) * 100 + n * 100) // (2 * n * 100) AS DECIMAL(38,0)) * 0.01
              AS DECIMAL(38,2)) AS avg_order_value,
         CAST(span AS INTEGER) AS lifespan_days,
         CAST(CAST((2 * CAST(n AS HUGEINT) * 365 * 100 + GREATEST(span, 1)) // (2 * GREATEST(span, 1))
                   AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS purchase_freq_per_year,
         CAST(CAST((2 * CAST(r * 100 AS HUGEINT) * 365 * 100 + GREATEST(span, 1) * 100)
                   // (2 * GREATEST(span, 1) * 100) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS estimated_annual_clv
  FROM c)
SELECT * FROM v
