-- Report: completed revenue, orders, average order value and customers; zeros when nothing sold.
WITH s AS (
  SELECT o.order_id, o.customer_id, i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01 AS net
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'completed')
SELECT CAST(COALESCE(SUM(net), 0) AS DOUBLE) AS total_revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
       CASE WHEN COUNT(DISTINCT order_id) = 0 THEN 0.0
            ELSE CAST(COALESCE(SUM(net), 0) AS DOUBLE) / COUNT(DISTINCT order_id) END AS average_order_value,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers
FROM s
