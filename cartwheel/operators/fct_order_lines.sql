-- Order lines with their order's, customer's and product's attributes, revenue, cost and profit.
WITH lines AS (
  SELECT *, CAST(CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
                      // 20000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS net
  FROM order_items)
SELECT i.order_item_id, i.order_id, i.product_id, o.customer_id, o.order_date, o.order_status, c.country,
       c.customer_segment, p.category, p.sub_category, i.quantity, i.net AS line_revenue,
       CAST(i.quantity * p.unit_cost AS DECIMAL(24,2)) AS line_cost,
       CAST(i.net - i.quantity * p.unit_cost AS DECIMAL(24,2)) AS line_profit
FROM lines i
LEFT JOIN shop_orders o ON i.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON i.product_id = p.product_id
