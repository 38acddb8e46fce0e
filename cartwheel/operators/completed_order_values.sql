-- Value of every completed order that has lines: sum of exact line nets.
SELECT o.customer_id, o.order_id, o.order_date,
       CAST(SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) AS DECIMAL(38,6)) AS order_value
FROM shop_orders o
JOIN order_items i ON i.order_id = o.order_id
WHERE o.order_status = 'completed'
GROUP BY o.customer_id, o.order_id, o.order_date
