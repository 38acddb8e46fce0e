-- Spend rank and share of lower spenders within each customer country.
WITH ov AS (
  SELECT o.customer_id, SUM(i.quantity * i.unit_price * (100 - i.discount_pct) * 0.01) AS v
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'completed' GROUP BY o.customer_id, o.order_id),
s AS (
  SELECT ov.customer_id, c.country, SUM(ov.v) AS total_spend
  FROM ov JOIN customers c ON c.customer_id = ov.customer_id GROUP BY ov.customer_id, c.country),
r AS (
  SELECT *, RANK() OVER (PARTITION BY country ORDER BY total_spend DESC NULLS FIRST) AS rk,
         RANK() OVER (PARTITION BY country ORDER BY total_spend ASC NULLS LAST) - 1 AS smaller,
         COUNT(*) OVER (PARTITION BY country) AS n
  FROM s)
SELECT customer_id, country AS customer_country, CAST(total_spend AS DECIMAL(38,6)) AS total_spend,
       CAST(rk AS INTEGER) AS rank_in_country,
       CASE WHEN n = 1 THEN 0.0
            ELSE CAST((2 * smaller * 1000 + (n - 1)) // (2 * (n - 1)) AS DOUBLE) / 1000 END AS percentile_in_country
FROM r
