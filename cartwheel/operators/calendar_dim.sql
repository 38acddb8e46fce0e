-- One calendar row per day over the span of stored orders, English names, ISO weekdays.
WITH span AS (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM shop_orders),
days AS (SELECT CAST(d AS DATE) AS d FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d))
SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM days
