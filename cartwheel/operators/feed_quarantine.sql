-- Raw order and line rows that cannot be loaded, with the first failing reason.
WITH t AS (
  SELECT *,
    regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS t_oid,
    regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS t_cid,
    regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS t_d,
    regexp_replace(shipping_cost, '^\s+|\s+$', '', 'g') AS t_sh
  FROM order_feed),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_oid, '-?[0-9]+') THEN TRY_CAST(t_oid AS BIGINT) END AS v_oid,
    CASE WHEN regexp_full_match(t_cid, '-?[0-9]+') THEN TRY_CAST(t_cid AS BIGINT) END AS v_cid,
    CASE WHEN regexp_full_match(t_d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_d AS DATE) END AS v_d,
    CASE WHEN order_status <> '' THEN order_status END AS v_st,
    CASE WHEN payment_method <> '' THEN payment_method END AS v_pm,
    CASE WHEN regexp_full_match(t_sh, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t_sh AS DECIMAL(10,2)) END AS v_sh
  FROM t),
po AS (
  SELECT *, (order_id IS NULL OR t_oid = '' OR v_oid IS NOT NULL)
        AND (customer_id IS NULL OR t_cid = '' OR v_cid IS NOT NULL)
        AND (order_date IS NULL OR t_d = '' OR v_d IS NOT NULL)
        AND (shipping_cost IS NULL OR t_sh = '' OR v_sh IS NOT NULL) AS ok,
        [order_id, customer_id, order_date, order_status, payment_method, shipping_cost] AS fields
  FROM p),
ti AS (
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
oq AS (
  SELECT fields, v_oid,
    CASE WHEN NOT ok THEN 'unparseable'
         WHEN v_oid IS NULL OR v_cid IS NULL OR v_d IS NULL THEN 'missing_value'
         WHEN v_cid NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
    END AS reason
  FROM po),
iq AS (
  SELECT fields,
    CASE WHEN NOT ok THEN 'unparseable'
         WHEN v_oid IS NULL OR v_pid IS NULL OR v_q IS NULL OR v_up IS NULL THEN 'missing_value'
         WHEN v_q <= 0 THEN 'bad_quantity'
         WHEN v_pid NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
         WHEN v_oid NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                            UNION ALL SELECT v_oid FROM oq WHERE reason IS NULL AND v_oid IS NOT NULL)
           THEN 'unknown_order'
    END AS reason
  FROM pio)
SELECT 'order_feed' AS source, fields, reason FROM oq WHERE reason IS NOT NULL
UNION ALL
SELECT 'item_feed' AS source, fields, reason FROM iq WHERE reason IS NOT NULL
