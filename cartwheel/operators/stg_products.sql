-- Silver products: name trimmed of spaces, unit margin.
SELECT product_id, trim(product_name, ' ') AS product_name, category, sub_category, unit_price, unit_cost,
       CAST(unit_price - unit_cost AS DECIMAL(11,2)) AS unit_margin
FROM products
