-- One-row KPIs over completed orders that have lines.
WITH s AS (
  SELECT o.order_id, o.customer_id, i.quantity,
         i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01 AS net
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'completed'),
t AS (SELECT COUNT(DISTINCT order_id) AS n, COUNT(DISTINCT customer_id) AS c,
             CAST(SUM(net) * 1000000 AS HUGEINT) AS u, SUM(quantity) AS q FROM s)
SELECT CAST(n AS BIGINT) AS total_orders, CAST(c AS BIGINT) AS total_customers,
       CAST(CAST((2 * u + 10000) // 20000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS total_revenue,
       CAST(CAST((2 * u * 100 + n * 1000000) // (2 * n * 1000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
         AS average_order_value,
       CAST(CAST((2 * CAST(q AS HUGEINT) * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
         AS avg_items_per_order
FROM t
