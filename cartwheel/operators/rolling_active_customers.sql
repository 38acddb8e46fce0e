-- Different buyers in the last 7, 30, 90 and 365 days of every calendar day.
WITH o AS (SELECT DISTINCT order_date, customer_id FROM shop_orders WHERE order_status = 'completed'),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS as_of_date FROM o)
SELECT as_of_date, window_days, count(DISTINCT customer_id) AS active_customers
FROM days CROSS JOIN (VALUES (7), (30), (90), (365)) w(window_days)
LEFT JOIN o ON order_date BETWEEN as_of_date - window_days + 1 AND as_of_date
GROUP BY as_of_date, window_days
