-- What every buyer has spent so far, on average per sale, and over how many days.
SELECT customer_id, sum(worth)::DECIMAL(38,6) AS total_revenue, count(*) AS total_orders,
       ((2 * (sum(worth) * 1000000)::HUGEINT + count(*) * 10000) // (count(*) * 20000))::DECIMAL(30,0) * 0.01
         AS avg_order_value,
       datediff('day', min(order_date), max(order_date))::INTEGER AS customer_lifespan_days
FROM shop_orders
JOIN (SELECT order_id, sum(quantity * unit_price * (100 - discount_pct))::DECIMAL(30,4) * 0.01 AS worth
      FROM order_items GROUP BY order_id) USING (order_id)
WHERE order_status = 'completed' GROUP BY customer_id
