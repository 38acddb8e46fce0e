-- Values seen more than once in Silver columns that must be unique.
WITH sc AS (SELECT customer_id, lower(trim(email, ' ')) AS email FROM customers)
SELECT 'stg_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value,
       CAST(COUNT(*) AS BIGINT) AS occurrences
FROM sc WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'stg_customers', 'email', email, COUNT(*) FROM sc WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'stg_products', 'product_id', CAST(product_id AS VARCHAR), COUNT(*) FROM products
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL SELECT 'stg_orders', 'order_id', CAST(order_id AS VARCHAR), COUNT(*) FROM shop_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL SELECT 'stg_order_items', 'order_item_id', CAST(order_item_id AS VARCHAR), COUNT(*) FROM order_items
  WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1
