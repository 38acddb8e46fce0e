-- Earliest completed order date per customer, lines not required.
SELECT customer_id, MIN(order_date) AS first_order_date
FROM shop_orders
WHERE order_status = 'completed'
GROUP BY customer_id
