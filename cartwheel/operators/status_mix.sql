-- Orders and share of all orders per order status.
WITH g AS (SELECT order_status, COUNT(*) AS n FROM shop_orders GROUP BY order_status),
t AS (SELECT SUM(n) AS total FROM g)
SELECT order_status, CAST(n AS BIGINT) AS orders,
       CAST((2 * n * 1000 + total) // (2 * total) AS DOUBLE) / 10 AS pct_of_orders
FROM g, t
