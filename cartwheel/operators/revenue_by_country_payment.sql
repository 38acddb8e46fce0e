-- Dashboard: completed revenue and orders per customer country and payment method.
WITH li AS (
  SELECT order_id,
         CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
              // 20000 AS DECIMAL(38,0)) * 0.01 AS line_revenue
  FROM order_items),
per AS (SELECT order_id, SUM(line_revenue) AS rev FROM li GROUP BY order_id),
fct AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.payment_method, COALESCE(p.rev, 0) AS order_revenue
  FROM shop_orders o LEFT JOIN per p ON p.order_id = o.order_id
  WHERE o.order_status = 'completed')
SELECT c.country, f.payment_method, CAST(SUM(f.order_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM fct f JOIN customers c ON c.customer_id = f.customer_id
GROUP BY c.country, f.payment_method
