-- Report a: the five product names with the most units ordered in December of any year.
SELECT product AS product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(row_number() OVER (ORDER BY sum(quantity) DESC, product) AS INTEGER) AS rank
FROM lines
WHERE month(order_date) = 12
GROUP BY product
ORDER BY total_quantity DESC, product_name
LIMIT 5
