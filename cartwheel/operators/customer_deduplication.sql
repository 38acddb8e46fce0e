-- One row per person: accounts whose cleaned emails are equal, with their completed orders together.
WITH li AS (
  SELECT order_id, CAST((2 * CAST(quantity * unit_price * (100 - discount_pct) * 10000 AS HUGEINT) + 10000)
                        // 20000 AS DECIMAL(38,0)) * 0.01 AS revenue
  FROM order_items),
people AS (
  SELECT customer_id,
         coalesce('mail ' || nullif(lower(trim(email, ' ')), ''), 'id ' || customer_id) AS person
  FROM customers),
totals AS (SELECT order_id, sum(revenue) AS revenue FROM li GROUP BY order_id),
bought AS (
  SELECT person, count(*) AS n, min(order_date) AS lo, max(order_date) AS hi, sum(revenue) AS revenue
  FROM people JOIN shop_orders USING (customer_id) LEFT JOIN totals USING (order_id)
  WHERE order_status = 'completed' GROUP BY person)
SELECT min(customer_id) AS person_id, list(customer_id ORDER BY customer_id) AS customer_ids,
       coalesce(any_value(n), 0) AS total_orders, any_value(lo) AS first_order_date, any_value(hi) AS last_order_date,
       CAST(coalesce(any_value(revenue), 0) AS DECIMAL(38,2)) AS lifetime_revenue
FROM people LEFT JOIN bought USING (person) GROUP BY person
