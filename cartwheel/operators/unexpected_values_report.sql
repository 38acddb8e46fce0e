-- Order statuses outside completed/cancelled/returned and RFM segments outside the five names.
WITH li AS (
  SELECT order_id,
         CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
              // 20000 AS DECIMAL(38,0)) * 0.01 AS line_revenue
  FROM order_items),
per AS (SELECT order_id, SUM(line_revenue) AS rev FROM li GROUP BY order_id),
fct AS (SELECT o.customer_id, o.order_id, o.order_date, COALESCE(p.rev, 0) AS rev
        FROM shop_orders o LEFT JOIN per p ON p.order_id = o.order_id WHERE o.order_status = 'completed'),
agg AS (SELECT customer_id, DATE '2026-01-01' - MAX(order_date) AS rec, COUNT(*) AS fr, SUM(rev) AS mo
        FROM fct GROUP BY customer_id),
sc AS (SELECT NTILE(4) OVER (ORDER BY rec DESC, customer_id) AS r, NTILE(4) OVER (ORDER BY fr, customer_id) AS f,
              NTILE(4) OVER (ORDER BY mo NULLS LAST, customer_id) AS m FROM agg),
seg AS (SELECT CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions'
                    WHEN r >= 3 AND f >= 2 THEN 'Loyal Customers'
                    WHEN r <= 2 AND f >= 3 THEN 'At Risk'
                    WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost'
                    ELSE 'Needs Attention' END AS s FROM sc)
SELECT 'stg_orders' AS model, 'order_status' AS column_name, order_status AS value, CAST(COUNT(*) AS BIGINT) AS rows
FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('completed', 'cancelled', 'returned')
GROUP BY order_status
UNION ALL
SELECT 'customer_rfm', 'rfm_segment', s, COUNT(*) FROM seg
WHERE s NOT IN ('Champions', 'Loyal Customers', 'At Risk', 'Lost', 'Needs Attention') GROUP BY s
