-- The five products most likely beside those of each buyer's latest completed order, without what they have.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
alone AS (SELECT product_id AS q, count(*) AS n FROM b GROUP BY q),
pairs AS (
  SELECT x.product_id AS q, y.product_id AS p, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  WHERE y.product_id IN (SELECT product_id FROM products) GROUP BY q, p HAVING count(*) >= 3),
bought AS (SELECT * FROM b JOIN shop_orders USING (order_id) WHERE order_status = 'completed'),
latest AS (SELECT customer_id, arg_max(order_id, (order_date, order_id)) AS order_id FROM bought GROUP BY customer_id),
scored AS (
  SELECT customer_id, p, q, together, n, together / n AS score
  FROM latest JOIN b USING (order_id) JOIN pairs ON q = product_id JOIN alone USING (q)
  WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = latest.customer_id AND o.product_id = p)),
best AS (FROM scored QUALIFY row_number() OVER (PARTITION BY customer_id, p ORDER BY score DESC, q) = 1)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, p) AS INTEGER) AS rank,
       p AS product_id, q AS because_of, CAST((2 * together * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS score
FROM best QUALIFY rank <= 5
