-- One profile row per customer: mart totals, RFM segment, estimated annual value and churn status.
WITH sc AS (SELECT customer_id, lower(trim(email, ' ')) AS email FROM customers),
li AS (
  SELECT order_id, product_id, quantity,
         CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
              // 20000 AS DECIMAL(38,0)) * 0.01 AS line_revenue
  FROM order_items),
per AS (SELECT order_id, SUM(line_revenue) AS rev FROM li GROUP BY order_id),
fct AS (SELECT o.order_id, o.customer_id, o.order_date, o.order_status, COALESCE(p.rev, 0) AS rev
        FROM shop_orders o LEFT JOIN per p ON p.order_id = o.order_id),
done AS (SELECT * FROM fct WHERE order_status = 'completed'),
agg AS (SELECT customer_id, DATE '2026-01-01' - MAX(order_date) AS rec, COUNT(*) AS fr, SUM(rev) AS mo,
               MAX(order_date) - MIN(order_date) AS span
        FROM done GROUP BY customer_id),
rfm AS (SELECT customer_id,
          CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions'
               WHEN r >= 3 AND f >= 2 THEN 'Loyal Customers'
               WHEN r <= 2 AND f >= 3 THEN 'At Risk'
               WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost'
               ELSE 'Needs Attention' END AS rfm_segment
        FROM (SELECT customer_id, NTILE(4) OVER (ORDER BY rec DESC, customer_id) AS r,
                     NTILE(4) OVER (ORDER BY fr, customer_id) AS f,
                     NTILE(4) OVER (ORDER BY mo NULLS LAST, customer_id) AS m FROM agg)),
clv AS (SELECT customer_id,
          CAST(CAST((2 * CAST(mo * 100 AS HUGEINT) * 365 * 100 + GREATEST(span, 1) * 100)
                    // (2 * GREATEST(span, 1) * 100) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS estimated_annual_clv
        FROM agg),
stats AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n, MAX(order_date) AS last, SUM(rev) AS rev
          FROM done GROUP BY customer_id),
lastc AS (SELECT customer_id, MAX(order_date) AS d FROM shop_orders WHERE order_status = 'completed' GROUP BY customer_id)
SELECT c.customer_id, lower(trim(c.email, ' ')) AS email, c.country, CAST(COALESCE(s.n, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(38,2)) AS lifetime_revenue,
       CAST(DATE '2026-01-01' - s.last AS INTEGER) AS days_since_last_order,
       r.rfm_segment, v.estimated_annual_clv,
       CASE WHEN l.d IS NULL THEN 'Never Purchased'
            WHEN DATE '2026-01-01' - l.d > 90 THEN 'Churned'
            WHEN DATE '2026-01-01' - l.d > 45 THEN 'At Risk'
            ELSE 'Active' END AS churn_status
FROM customers c
LEFT JOIN stats s ON s.customer_id = c.customer_id
LEFT JOIN rfm r ON r.customer_id = c.customer_id
LEFT JOIN clv v ON v.customer_id = c.customer_id
LEFT JOIN lastc l ON l.customer_id = c.customer_id
