-- The six surrogate keys of every loaded line, from dense ranks of the members.
, cust AS (SELECT customer_id, name, city, country,
                  row_number() OVER (ORDER BY customer_id, name, city, country) AS k
           FROM (SELECT DISTINCT customer_id, customer_name AS name, customer_city AS city,
                                 customer_country AS country FROM lines)),
emp AS (SELECT personnel_id, last_name, first_name,
               row_number() OVER (ORDER BY personnel_id, last_name, first_name) AS k
        FROM (SELECT DISTINCT personnel_id, last_name, first_name FROM lines)),
shp AS (SELECT shipper_id, name, row_number() OVER (ORDER BY shipper_id, name) AS k
        FROM (SELECT DISTINCT shipper_id, shipper_name AS name FROM lines)),
mon AS (SELECT year, month, row_number() OVER (ORDER BY year, month) AS k
        FROM (SELECT DISTINCT year(d) AS year, month(d) AS month
              FROM (SELECT order_date AS d FROM lines UNION ALL SELECT shipped_date FROM lines)))
SELECT l.order_id, l.product_id,
       row_number() OVER (ORDER BY l.order_id, l.product_id) AS product_key,
       c.k AS customer_key, e.k AS personnel_key, s.k AS shipper_key,
       mo.k AS order_time_key, ms.k AS ship_time_key
FROM lines l
JOIN cust c ON c.customer_id = l.customer_id AND c.name = l.customer_name
           AND c.city = l.customer_city AND c.country = l.customer_country
JOIN emp e ON e.personnel_id = l.personnel_id AND e.last_name = l.last_name AND e.first_name = l.first_name
JOIN shp s ON s.shipper_id = l.shipper_id AND s.name = l.shipper_name
JOIN mon mo ON mo.year = year(l.order_date) AND mo.month = month(l.order_date)
JOIN mon ms ON ms.year = year(l.shipped_date) AND ms.month = month(l.shipped_date)
