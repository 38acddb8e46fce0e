-- Completed revenue (cents) and orders per customer country.
WITH ov AS (
  SELECT o.customer_id, o.order_id, SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) AS v
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'completed' GROUP BY o.customer_id, o.order_id)
SELECT c.country,
       CAST(CAST((2 * CAST(SUM(ov.v) * 1000000 AS HUGEINT) + 10000) // 20000 AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(DISTINCT ov.order_id) AS BIGINT) AS orders
FROM ov JOIN customers c ON c.customer_id = ov.customer_id
GROUP BY c.country
