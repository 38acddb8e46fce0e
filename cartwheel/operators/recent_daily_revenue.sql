-- Completed revenue per day from 90 days before 2026-01-01 onwards.
SELECT o.order_date,
       CAST(CAST((2 * CAST(SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) * 1000000 AS HUGEINT)
                  + 10000) // 20000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS revenue
FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
WHERE o.order_status = 'completed' AND o.order_date >= DATE '2026-01-01' - INTERVAL 90 DAY
GROUP BY o.order_date
