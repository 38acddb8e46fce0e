-- Distinct active customers per first-purchase cohort month and order month.
WITH done AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
              FROM shop_orders WHERE order_status = 'completed'),
coh AS (SELECT customer_id, MIN(m) AS cohort_month FROM done GROUP BY customer_id)
SELECT c.cohort_month, d.m AS order_month,
       CAST(12 * (year(d.m) - year(c.cohort_month)) + month(d.m) - month(c.cohort_month) AS INTEGER) AS month_index,
       CAST(COUNT(DISTINCT d.customer_id) AS BIGINT) AS active_customers
FROM done d JOIN coh c USING (customer_id)
GROUP BY c.cohort_month, d.m
