-- Orders holding both categories of each pair (byte order), every pair seen at least once.
WITH oc AS (
  SELECT DISTINCT i.order_id, p.category
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  WHERE i.order_id IS NOT NULL AND p.category IS NOT NULL)
SELECT x.category AS category_a, y.category AS category_b, CAST(COUNT(*) AS BIGINT) AS co_occurrences
FROM oc x JOIN oc y ON x.order_id = y.order_id AND x.category COLLATE C < y.category COLLATE C
GROUP BY 1, 2
