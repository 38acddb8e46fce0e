-- Orders and share of all orders per payment method.
WITH g AS (SELECT payment_method, COUNT(*) AS n FROM shop_orders GROUP BY payment_method),
t AS (SELECT SUM(n) AS total FROM g)
SELECT payment_method, CAST(n AS BIGINT) AS orders,
       CAST((2 * n * 1000 + total) // (2 * total) AS DOUBLE) / 10 AS pct_of_orders
FROM g, t
