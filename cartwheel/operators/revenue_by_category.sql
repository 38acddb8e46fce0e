-- Completed revenue (cents) and units per product category.
WITH s AS (
  SELECT p.category, i.quantity, i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01 AS net
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  JOIN products p ON p.product_id = i.product_id
  WHERE o.order_status = 'completed')
SELECT category,
       CAST(CAST((2 * CAST(SUM(net) * 1000000 AS HUGEINT) + 10000) // 20000 AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM s GROUP BY category
