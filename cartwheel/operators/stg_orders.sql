-- Silver orders with the completed flag.
SELECT order_id, customer_id, order_date, order_status, payment_method, shipping_cost,
       order_status = 'completed' AS is_completed
FROM shop_orders
