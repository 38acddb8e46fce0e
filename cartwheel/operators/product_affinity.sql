-- Top pairs of catalogued products with names, support over all orders and confidence a -> b.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (
  SELECT x.product_id AS a, y.product_id AS c, COUNT(*) AS n
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  WHERE x.product_id IN (SELECT product_id FROM products) AND y.product_id IN (SELECT product_id FROM products)
  GROUP BY 1, 2 HAVING COUNT(*) >= 3 ORDER BY 3 DESC, 1, 2 LIMIT 50),
sup AS (SELECT product_id, COUNT(*) AS s FROM b GROUP BY product_id),
tot AS (SELECT COUNT(DISTINCT order_id) AS t FROM shop_orders)
SELECT p.a AS product_a, p.c AS product_b, pa.product_name AS product_a_name, pb.product_name AS product_b_name,
       CAST(p.n AS BIGINT) AS pair_count,
       CAST((2 * p.n * 10000 + tot.t) // (2 * tot.t) AS DOUBLE) / 10000 AS support,
       CAST((2 * p.n * 10000 + sup.s) // (2 * sup.s) AS DOUBLE) / 10000 AS confidence_a_to_b
FROM pairs p CROSS JOIN tot
JOIN products pa ON pa.product_id = p.a JOIN products pb ON pb.product_id = p.c
JOIN sup ON sup.product_id = p.a
