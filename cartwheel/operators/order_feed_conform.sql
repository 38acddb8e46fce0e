-- Rows of the raw order extract whose fields all parse, typed as orders.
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
  FROM p)
SELECT v_oid AS order_id, v_cid AS customer_id, v_d AS order_date, v_st AS order_status,
       v_pm AS payment_method, v_sh AS shipping_cost
FROM po WHERE ok
