-- Every Bronze constraint violation: one row per broken rule and offending value.
SELECT 'customers' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, CAST(NULL AS VARCHAR) AS value,
       CAST(COUNT(*) AS BIGINT) AS rows FROM customers WHERE customer_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'products', 'not_null', 'product_id', NULL, COUNT(*) FROM products WHERE product_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'shop_orders', 'not_null', 'order_id', NULL, COUNT(*) FROM shop_orders WHERE order_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'shop_orders', 'not_null', 'customer_id', NULL, COUNT(*) FROM shop_orders WHERE customer_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'shop_orders', 'not_null', 'order_date', NULL, COUNT(*) FROM shop_orders WHERE order_date IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'order_items', 'not_null', 'order_item_id', NULL, COUNT(*) FROM order_items WHERE order_item_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'order_items', 'not_null', 'order_id', NULL, COUNT(*) FROM order_items WHERE order_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'order_items', 'not_null', 'product_id', NULL, COUNT(*) FROM order_items WHERE product_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'order_items', 'not_null', 'quantity', NULL, COUNT(*) FROM order_items WHERE quantity IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'order_items', 'not_null', 'unit_price', NULL, COUNT(*) FROM order_items WHERE unit_price IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'customers', 'unique', 'customer_id', CAST(customer_id AS VARCHAR), COUNT(*) FROM customers
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'customers', 'unique', 'email', email, COUNT(*) FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'products', 'unique', 'product_id', CAST(product_id AS VARCHAR), COUNT(*) FROM products
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_orders', 'unique', 'order_id', CAST(order_id AS VARCHAR), COUNT(*) FROM shop_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_items', 'unique', 'order_item_id', CAST(order_item_id AS VARCHAR), COUNT(*) FROM order_items
  WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_orders', 'references', 'customer_id', CAST(customer_id AS VARCHAR), COUNT(*) FROM shop_orders o
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) GROUP BY customer_id
UNION ALL SELECT 'order_items', 'references', 'order_id', CAST(order_id AS VARCHAR), COUNT(*) FROM order_items i
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) GROUP BY order_id
UNION ALL SELECT 'order_items', 'references', 'product_id', CAST(product_id AS VARCHAR), COUNT(*) FROM order_items i
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) GROUP BY product_id
UNION ALL SELECT 'order_items', 'check', 'quantity', CAST(quantity AS VARCHAR), COUNT(*) FROM order_items WHERE quantity <= 0 GROUP BY quantity
UNION ALL SELECT 'customers', 'length', 'first_name', first_name, COUNT(*) FROM customers WHERE length(first_name) > 100 GROUP BY first_name
UNION ALL SELECT 'customers', 'length', 'last_name', last_name, COUNT(*) FROM customers WHERE length(last_name) > 100 GROUP BY last_name
UNION ALL SELECT 'customers', 'length', 'email', email, COUNT(*) FROM customers WHERE length(email) > 255 GROUP BY email
UNION ALL SELECT 'customers', 'length', 'country', country, COUNT(*) FROM customers WHERE length(country) > 100 GROUP BY country
UNION ALL SELECT 'customers', 'length', 'city', city, COUNT(*) FROM customers WHERE length(city) > 100 GROUP BY city
UNION ALL SELECT 'customers', 'length', 'customer_segment', customer_segment, COUNT(*) FROM customers
  WHERE length(customer_segment) > 50 GROUP BY customer_segment
UNION ALL SELECT 'products', 'length', 'product_name', product_name, COUNT(*) FROM products WHERE length(product_name) > 255 GROUP BY product_name
UNION ALL SELECT 'products', 'length', 'category', category, COUNT(*) FROM products WHERE length(category) > 100 GROUP BY category
UNION ALL SELECT 'products', 'length', 'sub_category', sub_category, COUNT(*) FROM products WHERE length(sub_category) > 100 GROUP BY sub_category
UNION ALL SELECT 'shop_orders', 'length', 'order_status', order_status, COUNT(*) FROM shop_orders WHERE length(order_status) > 50 GROUP BY order_status
UNION ALL SELECT 'shop_orders', 'length', 'payment_method', payment_method, COUNT(*) FROM shop_orders
  WHERE length(payment_method) > 50 GROUP BY payment_method
