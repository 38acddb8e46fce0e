-- The 31 Silver and Gold data checks with their failure counts.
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
checks AS (
  SELECT 'stg_customers' AS model, 'customer_id' AS column_name, 'unique' AS check_name,
         (SELECT COUNT(*) FROM (SELECT customer_id FROM sc WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'stg_customers', 'email', 'unique', (SELECT COUNT(*) FROM (SELECT email FROM sc WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_products', 'product_id', 'unique', (SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_orders', 'order_id', 'unique', (SELECT COUNT(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'unique', (SELECT COUNT(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', (SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dim_products', 'product_id', 'unique', (SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'fct_orders', 'order_id', 'unique', (SELECT COUNT(*) FROM (SELECT order_id FROM fct WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'customer_rfm', 'customer_id', 'unique', (SELECT COUNT(*) FROM (SELECT customer_id FROM rfm WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'customer_clv', 'customer_id', 'unique', (SELECT COUNT(*) FROM (SELECT customer_id FROM agg WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', (SELECT COUNT(*) FROM sc WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_customers', 'email', 'not_null', (SELECT COUNT(*) FROM sc WHERE email IS NULL)
  UNION ALL SELECT 'stg_products', 'product_id', 'not_null', (SELECT COUNT(*) FROM products WHERE product_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', (SELECT COUNT(*) FROM shop_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', (SELECT COUNT(*) FROM shop_orders WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'not_null', (SELECT COUNT(*) FROM order_items WHERE order_item_id IS NULL)
  UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', (SELECT COUNT(*) FROM order_items WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_order_items', 'product_id', 'not_null', (SELECT COUNT(*) FROM order_items WHERE product_id IS NULL)
  UNION ALL SELECT 'stg_order_items', 'quantity', 'not_null', (SELECT COUNT(*) FROM order_items WHERE quantity IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_products', 'product_id', 'not_null', (SELECT COUNT(*) FROM products WHERE product_id IS NULL)
  UNION ALL SELECT 'fct_orders', 'order_id', 'not_null', (SELECT COUNT(*) FROM fct WHERE order_id IS NULL)
  UNION ALL SELECT 'fct_orders', 'customer_id', 'not_null', (SELECT COUNT(*) FROM fct WHERE customer_id IS NULL)
  UNION ALL SELECT 'customer_rfm', 'customer_id', 'not_null', (SELECT COUNT(*) FROM rfm WHERE customer_id IS NULL)
  UNION ALL SELECT 'customer_clv', 'customer_id', 'not_null', (SELECT COUNT(*) FROM agg WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'customer_id', 'relationship', (SELECT COUNT(*) FROM shop_orders o WHERE customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
  UNION ALL SELECT 'stg_order_items', 'order_id', 'relationship', (SELECT COUNT(*) FROM order_items i WHERE order_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))
  UNION ALL SELECT 'stg_order_items', 'product_id', 'relationship', (SELECT COUNT(*) FROM order_items i WHERE product_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
  UNION ALL SELECT 'fct_orders', 'customer_id', 'relationship', (SELECT COUNT(*) FROM fct o WHERE customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
  UNION ALL SELECT 'stg_orders', 'order_status', 'accepted_values', (SELECT COUNT(DISTINCT order_status) FROM shop_orders
      WHERE order_status IS NOT NULL AND order_status NOT IN ('completed', 'cancelled', 'returned'))
  UNION ALL SELECT 'customer_rfm', 'rfm_segment', 'accepted_values', (SELECT COUNT(DISTINCT rfm_segment) FROM rfm
      WHERE rfm_segment NOT IN ('Champions', 'Loyal Customers', 'At Risk', 'Lost', 'Needs Attention')))
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
