-- A year's worth of every buyer at their pace so far; a single day of sales counts as one day.
WITH buyers AS (
  SELECT customer_id, count(*) AS n, sum(worth)::DECIMAL(38,6) AS spent, (sum(worth) * 1000000)::HUGEINT AS micros,
         greatest(1, datediff('day', min(order_date), max(order_date))) AS days
  FROM shop_orders
  JOIN (SELECT order_id, sum(quantity * unit_price * (100 - discount_pct))::DECIMAL(30,4) * 0.01 AS worth
        FROM order_items GROUP BY order_id) USING (order_id)
  WHERE order_status = 'completed' GROUP BY customer_id)
SELECT customer_id, spent AS total_revenue, n AS total_orders,
       ((2 * micros + n * 10000) // (n * 20000))::DECIMAL(30,0) * 0.01 AS avg_order_value,
       ((2 * n * 36500 + days) // (2 * days))::DECIMAL(30,0) * 0.01 AS purchase_freq_per_year,
       ((2 * micros * 365 + days * 10000) // (days * 20000))::DECIMAL(30,0) * 0.01 AS predicted_annual_clv
FROM buyers
