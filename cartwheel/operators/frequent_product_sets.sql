-- Sets of 2 to 4 products contained in at least ceil(0.0005 x baskets) baskets, by brute force.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
m AS (SELECT CAST(ceil(COUNT(DISTINCT order_id) * 0.0005) AS BIGINT) AS m FROM b),
f AS (SELECT b.* FROM b WHERE product_id IN (SELECT product_id FROM b GROUP BY product_id
                                            HAVING COUNT(*) >= (SELECT m FROM m))),
s2 AS (SELECT [x.product_id, y.product_id] AS products, COUNT(*) AS n FROM f x JOIN f y
       ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1),
s3 AS (SELECT [x.product_id, y.product_id, z.product_id] AS products, COUNT(*) AS n FROM f x
       JOIN f y ON x.order_id = y.order_id AND x.product_id < y.product_id
       JOIN f z ON x.order_id = z.order_id AND y.product_id < z.product_id GROUP BY 1),
s4 AS (SELECT [x.product_id, y.product_id, z.product_id, w.product_id] AS products, COUNT(*) AS n FROM f x
       JOIN f y ON x.order_id = y.order_id AND x.product_id < y.product_id
       JOIN f z ON x.order_id = z.order_id AND y.product_id < z.product_id
       JOIN f w ON x.order_id = w.order_id AND z.product_id < w.product_id GROUP BY 1)
SELECT products, 2 AS size, CAST(n AS BIGINT) AS orders FROM s2, m WHERE n >= m.m
UNION ALL SELECT products, 3, n FROM s3, m WHERE n >= m.m
UNION ALL SELECT products, 4, n FROM s4, m WHERE n >= m.m
