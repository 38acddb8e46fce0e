-- Customers by RFM segment at each month start up to 2026-01-01 and at the month start before.
WITH li AS (
  SELECT order_id, CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 10000 AS HUGEINT) + 10000)
                        // 20000 AS DECIMAL(38,0)) * 0.01 AS revenue
  FROM order_items),
totals AS (SELECT order_id, sum(revenue) AS revenue FROM li GROUP BY order_id),
o AS (SELECT * FROM shop_orders LEFT JOIN totals USING (order_id) WHERE order_status = 'completed'),
dates AS (
  SELECT unnest(generate_series(date_trunc('month', min(order_date)) + INTERVAL 1 MONTH, DATE '2026-01-01',
                                INTERVAL 1 MONTH))::DATE AS s FROM o),
buyers AS (
  SELECT s, customer_id, s - max(order_date) AS days, count(*) AS n, coalesce(sum(revenue), 0) AS revenue
  FROM dates JOIN o ON order_date < s GROUP BY s, customer_id),
scores AS (
  SELECT s, customer_id, ntile(4) OVER (PARTITION BY s ORDER BY days DESC, customer_id) AS r,
         ntile(4) OVER (PARTITION BY s ORDER BY n, customer_id) AS f,
         ntile(4) OVER (PARTITION BY s ORDER BY revenue, customer_id) AS m
  FROM buyers),
segments AS (
  SELECT s, customer_id,
         CASE WHEN least(r, f, m) >= 3 THEN 'Champions' WHEN r >= 3 AND f >= 2 THEN 'Loyal Customers'
              WHEN r <= 2 AND f >= 3 THEN 'At Risk' WHEN greatest(r, f, m) <= 2 THEN 'Lost'
              ELSE 'Needs Attention' END AS segment
  FROM scores)
SELECT now.s AS snapshot_date, before.segment AS from_segment, now.segment AS to_segment, count(*) AS customers
FROM segments now LEFT JOIN segments before
  ON before.customer_id = now.customer_id AND before.s = now.s - INTERVAL 1 MONTH
GROUP BY ALL
