-- Stored and incoming rows breaking value rules: positive quantity, non-negative prices, length limits.
WITH ti AS (
  SELECT *,
    regexp_replace(order_item_id, '^\s+|\s+$', '', 'g') AS t_iid,
    regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS t_oid,
    regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS t_pid,
    regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS t_q,
    regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS t_up,
    regexp_replace(discount_pct, '^\s+|\s+$', '', 'g') AS t_dp
  FROM item_feed),
pi AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_iid, '-?[0-9]+') THEN TRY_CAST(t_iid AS BIGINT) END AS v_iid,
    CASE WHEN regexp_full_match(t_oid, '-?[0-9]+') THEN TRY_CAST(t_oid AS BIGINT) END AS v_oid,
    CASE WHEN regexp_full_match(t_pid, '-?[0-9]+') THEN TRY_CAST(t_pid AS BIGINT) END AS v_pid,
    CASE WHEN regexp_full_match(t_q, '-?[0-9]+') THEN TRY_CAST(t_q AS INTEGER) END AS v_q,
    CASE WHEN regexp_full_match(t_up, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t_up AS DECIMAL(10,2)) END AS v_up,
    CASE WHEN regexp_full_match(t_dp, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t_dp AS DECIMAL(5,2)) END AS v_dp
  FROM ti),
pio AS (
  SELECT *, (order_item_id IS NULL OR t_iid = '' OR v_iid IS NOT NULL)
        AND (order_id IS NULL OR t_oid = '' OR v_oid IS NOT NULL)
        AND (product_id IS NULL OR t_pid = '' OR v_pid IS NOT NULL)
        AND (quantity IS NULL OR t_q = '' OR v_q IS NOT NULL)
        AND (unit_price IS NULL OR t_up = '' OR v_up IS NOT NULL)
        AND (discount_pct IS NULL OR t_dp = '' OR v_dp IS NOT NULL) AS ok,
        [order_item_id, order_id, product_id, quantity, unit_price, discount_pct] AS fields
  FROM pi),
r AS (
  SELECT 'customers' AS table_name, 'max_length' AS rule, 'first_name' AS column_name,
         CAST(customer_id AS VARCHAR) AS row_id, first_name AS value FROM customers WHERE length(first_name) > 100
  UNION ALL SELECT 'customers', 'max_length', 'last_name', CAST(customer_id AS VARCHAR), last_name FROM customers WHERE length(last_name) > 100
  UNION ALL SELECT 'customers', 'max_length', 'email', CAST(customer_id AS VARCHAR), email FROM customers WHERE length(email) > 255
  UNION ALL SELECT 'customers', 'max_length', 'country', CAST(customer_id AS VARCHAR), country FROM customers WHERE length(country) > 100
  UNION ALL SELECT 'customers', 'max_length', 'city', CAST(customer_id AS VARCHAR), city FROM customers WHERE length(city) > 100
  UNION ALL SELECT 'customers', 'max_length', 'customer_segment', CAST(customer_id AS VARCHAR), customer_segment FROM customers WHERE length(customer_segment) > 50
  UNION ALL SELECT 'products', 'max_length', 'product_name', CAST(product_id AS VARCHAR), product_name FROM products WHERE length(product_name) > 255
  UNION ALL SELECT 'products', 'max_length', 'category', CAST(product_id AS VARCHAR), category FROM products WHERE length(category) > 100
  UNION ALL SELECT 'products', 'max_length', 'sub_category', CAST(product_id AS VARCHAR), sub_category FROM products WHERE length(sub_category) > 100
  UNION ALL SELECT 'products', 'price_nonnegative', 'unit_price', CAST(product_id AS VARCHAR), CAST(unit_price AS VARCHAR) FROM products WHERE unit_price < 0
  UNION ALL SELECT 'products', 'cost_nonnegative', 'unit_cost', CAST(product_id AS VARCHAR), CAST(unit_cost AS VARCHAR) FROM products WHERE unit_cost < 0
  UNION ALL SELECT 'order_items', 'quantity_positive', 'quantity', CAST(order_item_id AS VARCHAR), CAST(quantity AS VARCHAR) FROM order_items WHERE quantity <= 0
  UNION ALL SELECT 'order_items', 'price_nonnegative', 'unit_price', CAST(order_item_id AS VARCHAR), CAST(unit_price AS VARCHAR) FROM order_items WHERE unit_price < 0
  UNION ALL SELECT 'item_feed', 'quantity_positive', 'quantity', CAST(v_iid AS VARCHAR), CAST(v_q AS VARCHAR) FROM pio WHERE ok AND v_q <= 0
  UNION ALL SELECT 'item_feed', 'price_nonnegative', 'unit_price', CAST(v_iid AS VARCHAR), CAST(v_up AS VARCHAR) FROM pio WHERE ok AND v_up < 0)
SELECT * FROM r
