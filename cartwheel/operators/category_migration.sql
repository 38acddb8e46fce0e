-- Customers by the best-selling category of their first and of their latest completed order.
WITH sold AS (
  SELECT o.customer_id, o.order_date, o.order_id, p.category,
         SUM(i.quantity * i.unit_price * (100 - COALESCE(i.discount_pct, 0))) AS revenue
  FROM shop_orders o JOIN order_items i USING (order_id) LEFT JOIN products p USING (product_id)
  WHERE o.order_status = 'completed'
  GROUP BY ALL),
main AS (
  SELECT * FROM sold
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, order_id, order_date
                             ORDER BY revenue DESC, category NULLS LAST) = 1),
placed AS (
  SELECT customer_id, category,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n,
         COUNT(*) OVER (PARTITION BY customer_id) AS orders
  FROM main)
SELECT a.category AS first_category, b.category AS latest_category, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE a.orders > 1) AS repeat_customers
FROM placed a JOIN placed b ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.n = 1 AND b.n = b.orders
GROUP BY ALL
