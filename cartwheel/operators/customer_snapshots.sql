-- What each buyer's orders said at every month start up to 2026-01-01, and the orders of the next 90 days.
WITH li AS (
  SELECT order_id, CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 10000 AS HUGEINT) + 10000)
                        // 20000 AS DECIMAL(38,0)) * 0.01 AS revenue
  FROM order_items),
totals AS (SELECT order_id, sum(revenue) AS revenue FROM li GROUP BY order_id),
o AS (SELECT *, order_status = 'completed' AS done FROM shop_orders LEFT JOIN totals USING (order_id)),
dates AS (
  SELECT unnest(generate_series(date_trunc('month', min(order_date)) + INTERVAL 1 MONTH, DATE '2026-01-01',
                                INTERVAL 1 MONTH))::DATE AS s FROM o WHERE done),
found AS (
  SELECT s, customer_id, s - max(order_date) FILTER (done AND order_date < s) AS days,
         count(*) FILTER (done AND order_date < s) AS n,
         sum(revenue) FILTER (done AND order_date < s) AS revenue,
         count(*) FILTER (order_status IN ('cancelled', 'returned') AND order_date < s) AS problems,
         count(*) FILTER (done AND order_date >= s AND order_date < s + 90) AS ahead
  FROM dates CROSS JOIN o GROUP BY s, customer_id)
SELECT s AS snapshot_date, customer_id, CAST(days AS INTEGER) AS recency_days, n AS frequency,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS monetary, problems AS problem_orders,
       CASE WHEN days > 90 THEN 'Churned' WHEN days > 45 THEN 'At Risk' ELSE 'Active' END AS churn_status,
       CASE WHEN DATE '2026-01-01' - s >= 90 THEN ahead END AS next_90_days
FROM found WHERE n > 0
