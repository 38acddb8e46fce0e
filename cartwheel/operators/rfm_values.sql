-- Days since the last sale, sales and their worth for every buyer on 2026-01-01.
SELECT customer_id, datediff('day', max(order_date), DATE '2026-01-01')::INTEGER AS recency_days,
       count(*) AS frequency, sum(worth)::DECIMAL(38,6) AS monetary
FROM shop_orders
JOIN (SELECT order_id, sum(quantity * unit_price * (100 - discount_pct))::DECIMAL(30,4) * 0.01 AS worth
      FROM order_items GROUP BY order_id) USING (order_id)
WHERE order_status = 'completed' GROUP BY customer_id
