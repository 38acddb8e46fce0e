-- Report: the 20 products with the highest completed revenue.
SELECT p.product_id, p.product_name, p.category,
       CAST(SUM(i.quantity) AS BIGINT) AS total_units_sold,
       CAST(SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) AS DOUBLE) AS total_revenue
FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
WHERE o.order_status = 'completed'
GROUP BY p.product_id, p.product_name, p.category
ORDER BY total_revenue DESC NULLS LAST, p.product_id
LIMIT 20
