-- Silver rows whose required columns are NULL, one row per (row, column).
WITH sc AS (SELECT customer_id, lower(trim(email, ' ')) AS email FROM customers)
SELECT 'stg_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS row_key FROM sc WHERE customer_id IS NULL
UNION ALL SELECT 'stg_customers', 'email', CAST(customer_id AS VARCHAR) FROM sc WHERE email IS NULL
UNION ALL SELECT 'stg_products', 'product_id', CAST(product_id AS VARCHAR) FROM products WHERE product_id IS NULL
UNION ALL SELECT 'stg_orders', 'order_id', CAST(order_id AS VARCHAR) FROM shop_orders WHERE order_id IS NULL
UNION ALL SELECT 'stg_orders', 'customer_id', CAST(order_id AS VARCHAR) FROM shop_orders WHERE customer_id IS NULL
UNION ALL SELECT 'stg_order_items', 'order_item_id', CAST(order_item_id AS VARCHAR) FROM order_items WHERE order_item_id IS NULL
UNION ALL SELECT 'stg_order_items', 'order_id', CAST(order_item_id AS VARCHAR) FROM order_items WHERE order_id IS NULL
UNION ALL SELECT 'stg_order_items', 'product_id', CAST(order_item_id AS VARCHAR) FROM order_items WHERE product_id IS NULL
UNION ALL SELECT 'stg_order_items', 'quantity', CAST(order_item_id AS VARCHAR) FROM order_items WHERE quantity IS NULL
