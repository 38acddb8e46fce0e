-- Gold order fact: every order with units, revenue from cent-rounded lines and total with shipping.
WITH li AS (
  SELECT order_id, quantity,
         CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
              // 20000 AS DECIMAL(38,0)) * 0.01 AS line_revenue
  FROM order_items),
per AS (SELECT order_id, SUM(quantity) AS units, SUM(line_revenue) AS rev FROM li GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.payment_method, o.shipping_cost,
       o.order_status = 'completed' AS is_completed,
       CAST(COALESCE(p.units, 0) AS BIGINT) AS total_units,
       CAST(COALESCE(p.rev, 0) AS DECIMAL(38,2)) AS order_revenue,
       CAST(COALESCE(p.rev, 0) + o.shipping_cost AS DECIMAL(38,2)) AS order_total
FROM shop_orders o LEFT JOIN per p ON p.order_id = o.order_id
