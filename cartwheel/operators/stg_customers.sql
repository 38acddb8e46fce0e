-- Silver customers: names trimmed of spaces, email trimmed and lower-cased.
SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       lower(trim(email, ' ')) AS email, country, city, signup_date, customer_segment
FROM customers
