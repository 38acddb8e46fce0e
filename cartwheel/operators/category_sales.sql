-- Dashboard: revenue and units per category from the product mart, unsold categories at zero.
WITH li AS (
  SELECT i.product_id, i.quantity,
         CAST((2 * CAST(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
              // 20000 AS DECIMAL(38,0)) * 0.01 AS line_revenue
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.order_status = 'completed'),
s AS (SELECT product_id, SUM(quantity) AS u, SUM(line_revenue) AS r FROM li GROUP BY product_id),
dim AS (
  SELECT p.product_id, trim(p.product_name, ' ') AS product_name, p.category,
         CAST(p.unit_price - p.unit_cost AS DECIMAL(11,2)) AS unit_margin,
         CAST(COALESCE(s.u, 0) AS BIGINT) AS total_units_sold,
         CAST(COALESCE(s.r, 0) AS DECIMAL(38,2)) AS total_revenue
  FROM products p LEFT JOIN s ON s.product_id = p.product_id)
SELECT category, CAST(SUM(total_revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(total_units_sold) AS BIGINT) AS units_sold
FROM dim GROUP BY category
