-- Per first-purchase cohort month: customers and percent with a second completed order within 30, 60 and 90 days; NULL until the window has passed.
WITH s AS (
  SELECT customer_id, order_date,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS k
  FROM shop_orders WHERE order_status = 'completed'),
c AS (
  SELECT customer_id, MAX(order_date) FILTER (WHERE k = 1) AS d1, MAX(order_date) FILTER (WHERE k = 2) AS d2
  FROM s GROUP BY customer_id),
g AS (SELECT CAST(date_trunc('month', d1) AS DATE) AS cohort_month, d2 - d1 AS gap FROM c)
SELECT cohort_month, CAST(COUNT(*) AS BIGINT) AS cohort_size,
       CASE WHEN last_day(cohort_month) + 30 <= (SELECT MAX(order_date) FROM s) THEN
         CAST((2 * COUNT(*) FILTER (WHERE gap <= 30) * 1000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 END AS pct_repeat_30d,
       CASE WHEN last_day(cohort_month) + 60 <= (SELECT MAX(order_date) FROM s) THEN
         CAST((2 * COUNT(*) FILTER (WHERE gap <= 60) * 1000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 END AS pct_repeat_60d,
       CASE WHEN last_day(cohort_month) + 90 <= (SELECT MAX(order_date) FROM s) THEN
         CAST((2 * COUNT(*) FILTER (WHERE gap <= 90) * 1000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 END AS pct_repeat_90d
FROM g GROUP BY cohort_month
