-- Report: the 50 customers with the highest revenue grown by lifespan in years.
WITH ov AS (
  SELECT o.customer_id, o.order_id, o.order_date,
         SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) AS order_value
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'completed'
  GROUP BY o.customer_id, o.order_id, o.order_date),
c AS (
  SELECT customer_id, SUM(order_value) AS total_revenue, COUNT(*) AS total_orders,
         MAX(order_date) - MIN(order_date) AS span
  FROM ov GROUP BY customer_id)
SELECT customer_id, CAST(total_revenue AS DECIMAL(38,6)) AS total_revenue,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_revenue AS DOUBLE) / total_orders AS avg_order_value,
       CAST(span AS INTEGER) AS customer_lifespan_days,
       CAST(total_revenue AS DOUBLE) * (365 + span) / 365 AS estimated_clv
FROM c
ORDER BY estimated_clv DESC NULLS LAST, customer_id
LIMIT 50
