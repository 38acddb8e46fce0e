-- Child rows whose key matches no parent: orders of unknown customers, lines of unknown orders or products.
SELECT 'shop_orders' AS child_table, 'customer_id' AS column_name, o.order_id AS child_key, o.customer_id AS missing_value
FROM shop_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items', 'order_id', i.order_item_id, i.order_id FROM order_items i WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items', 'product_id', i.order_item_id, i.product_id FROM order_items i WHERE i.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
