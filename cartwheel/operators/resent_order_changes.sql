-- Orders sent again with values that differ from the stored row, one row per differing column.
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
f AS (SELECT DISTINCT v_oid, v_cid, v_d, v_st, v_pm, v_sh FROM po WHERE ok),
j AS (SELECT f.*, o.customer_id AS s_cid, o.order_date AS s_d, o.order_status AS s_st,
             o.payment_method AS s_pm, o.shipping_cost AS s_sh
      FROM f JOIN shop_orders o ON o.order_id = f.v_oid),
d AS (
  SELECT v_oid AS order_id, 'customer_id' AS column_name, CAST(s_cid AS VARCHAR) AS stored_value,
         CAST(v_cid AS VARCHAR) AS feed_value, v_cid IS NOT DISTINCT FROM s_cid AS same FROM j
  UNION ALL SELECT v_oid, 'order_date', CAST(s_d AS VARCHAR), CAST(v_d AS VARCHAR), v_d IS NOT DISTINCT FROM s_d FROM j
  UNION ALL SELECT v_oid, 'order_status', s_st, v_st, v_st IS NOT DISTINCT FROM s_st FROM j
  UNION ALL SELECT v_oid, 'payment_method', s_pm, v_pm, v_pm IS NOT DISTINCT FROM s_pm FROM j
  UNION ALL SELECT v_oid, 'shipping_cost', CAST(s_sh AS VARCHAR), CAST(v_sh AS VARCHAR),
                   v_sh IS NOT DISTINCT FROM s_sh FROM j)
SELECT order_id, column_name, stored_value, feed_value FROM d WHERE NOT same
