-- Churn status of every customer from days since the last completed order (as of 2026-01-01).
WITH last AS (SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(*) AS n
              FROM shop_orders WHERE order_status = 'completed' GROUP BY customer_id)
SELECT c.customer_id, c.customer_segment, l.last_order_date,
       CAST(DATE '2026-01-01' - l.last_order_date AS INTEGER) AS days_since_last_order,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS total_orders,
       CASE WHEN l.last_order_date IS NULL THEN 'Never Purchased'
            WHEN DATE '2026-01-01' - l.last_order_date > 90 THEN 'Churned'
            WHEN DATE '2026-01-01' - l.last_order_date > 45 THEN 'At Risk'
            ELSE 'Active' END AS churn_status
FROM customers c LEFT JOIN last l ON l.customer_id = c.customer_id
