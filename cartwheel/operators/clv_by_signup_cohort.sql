-- Revenue and revenue per customer by signup month, counting customers who never bought.
WITH ov AS (
  SELECT o.customer_id, SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) AS order_value
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'completed'
  GROUP BY o.customer_id, o.order_id),
spend AS (SELECT customer_id, SUM(order_value) AS rev FROM ov GROUP BY customer_id),
m AS (
  SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month, COUNT(*) AS customers,
         CAST(SUM(s.rev) * 1000000 AS HUGEINT) AS u
  FROM customers c LEFT JOIN spend s ON s.customer_id = c.customer_id
  GROUP BY 1)
SELECT signup_month, CAST(customers AS BIGINT) AS customers,
       CAST(CAST((2 * u + 10000) // 20000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS cohort_total_revenue,
       CAST(CAST((2 * u * 100 + customers * 1000000) // (2 * customers * 1000000) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS avg_clv_per_customer
FROM m
