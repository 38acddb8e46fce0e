-- Dashboard: customers whose last completed order is more than 45 days before 2026-01-01.
WITH li AS (
  SELECT order_id,
         CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
              // 20000 AS DECIMAL(38,0)) * 0.01 AS line_revenue
  FROM order_items),
stats AS (
  SELECT o.customer_id, COUNT(DISTINCT o.order_id) AS total_orders, MAX(o.order_date) AS last_order_date,
         SUM(li.line_revenue) AS lifetime_revenue
  FROM shop_orders o LEFT JOIN li ON li.order_id = o.order_id
  WHERE o.order_status = 'completed'
  GROUP BY o.customer_id)
SELECT c.customer_id, lower(trim(c.email, ' ')) AS email, c.country, CAST(s.total_orders AS BIGINT) AS total_orders,
       s.last_order_date, CAST(DATE '2026-01-01' - s.last_order_date AS INTEGER) AS days_since_last_order,
       CAST(COALESCE(s.lifetime_revenue, 0) AS DECIMAL(38,2)) AS lifetime_revenue
FROM customers c JOIN stats s ON s.customer_id = c.customer_id
WHERE DATE '2026-01-01' - s.last_order_date > 45
