-- Gold customer dimension over completed orders (cent-rounded lines), as of 2026-01-01.
WITH li AS (
  SELECT order_id,
         CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
              // 20000 AS DECIMAL(38,0)) * 0.01 AS line_revenue
  FROM order_items),
stats AS (
  SELECT o.customer_id,
         COUNT(DISTINCT o.order_id) FILTER (WHERE o.order_status = 'completed') AS total_orders,
         MIN(o.order_date) FILTER (WHERE o.order_status = 'completed') AS first_order_date,
         MAX(o.order_date) FILTER (WHERE o.order_status = 'completed') AS last_order_date,
         SUM(li.line_revenue) FILTER (WHERE o.order_status = 'completed') AS lifetime_revenue
  FROM shop_orders o LEFT JOIN li ON li.order_id = o.order_id
  GROUP BY o.customer_id)
SELECT c.customer_id, trim(c.first_name, ' ') AS first_name, trim(c.last_name, ' ') AS last_name,
       lower(trim(c.email, ' ')) AS email, c.country, c.city, c.signup_date, c.customer_segment,
       CAST(COALESCE(s.total_orders, 0) AS BIGINT) AS total_orders, s.first_order_date, s.last_order_date,
       CAST(COALESCE(s.lifetime_revenue, 0) AS DECIMAL(38,2)) AS lifetime_revenue,
       CAST(DATE '2026-01-01' - s.last_order_date AS INTEGER) AS days_since_last_order
FROM customers c LEFT JOIN stats s ON s.customer_id = c.customer_id
