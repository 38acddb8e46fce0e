-- Report: completed revenue and distinct orders per month.
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count
FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
WHERE o.order_status = 'completed'
GROUP BY 1
