-- Silver order lines with the net amount rounded half away from zero to cents.
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct,
       CAST(CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 0.01 * 1000000 AS HUGEINT) + 10000)
                 // 20000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS line_revenue
FROM order_items
