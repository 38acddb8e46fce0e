-- Position of each completed order among the customer's, with the gap to the previous one.
SELECT customer_id, order_id, order_date,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS order_sequence,
       LAG(order_date) OVER w AS previous_order_date,
       CAST(order_date - LAG(order_date) OVER w AS INTEGER) AS days_since_previous_order
FROM shop_orders
WHERE order_status = 'completed'
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
