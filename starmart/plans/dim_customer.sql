-- Customers with at least one loaded line, numbered by customer_id.
SELECT row_number() OVER (ORDER BY customer_id, name, city, country) AS id, customer_id, name, city, country
FROM (SELECT DISTINCT customer_id, customer_name AS name, customer_city AS city,
                      customer_country AS country FROM lines)
