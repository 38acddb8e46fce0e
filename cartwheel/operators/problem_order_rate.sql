-- Cancelled or returned share of each customer's orders, to one decimal.
WITH c AS (
  SELECT customer_id,
         COUNT(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
         COUNT(*) FILTER (WHERE order_status IN ('cancelled', 'returned')) AS problem_orders,
         COUNT(*) AS all_orders
  FROM shop_orders GROUP BY customer_id)
SELECT customer_id, CAST(completed_orders AS BIGINT) AS completed_orders,
       CAST(problem_orders AS BIGINT) AS problem_orders,
       CAST((2 * problem_orders * 1000 + all_orders) // (2 * all_orders) AS DOUBLE) / 10 AS problem_order_pct
FROM c WHERE problem_orders > 0
