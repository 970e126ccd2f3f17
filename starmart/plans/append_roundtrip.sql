-- Turnover facts after storing them in two appended batches: exactly the fact table.
, cust AS (SELECT customer_id, name, city, country,
                  row_number() OVER (ORDER BY customer_id, name, city, country) AS k
           FROM (SELECT DISTINCT customer_id, customer_name AS name, customer_city AS city,
                                 customer_country AS country FROM lines)),
emp AS (SELECT personnel_id, row_number() OVER (ORDER BY personnel_id) AS k
        FROM (SELECT DISTINCT personnel_id FROM lines)),
shp AS (SELECT shipper_id, row_number() OVER (ORDER BY shipper_id) AS k
        FROM (SELECT DISTINCT shipper_id FROM lines)),
mon AS (SELECT year, month, row_number() OVER (ORDER BY year, month) AS k
        FROM (SELECT DISTINCT year(d) AS year, month(d) AS month
              FROM (SELECT order_date AS d FROM lines UNION ALL SELECT shipped_date FROM lines)))
SELECT row_number() OVER (ORDER BY l.order_id, l.product_id) AS id,
       row_number() OVER (ORDER BY l.order_id, l.product_id) AS product_id,
       c.k AS customer_id, e.k AS personnel_id, s.k AS shipper_id, mo.k AS time_id,
       l.turnover AS turnover
FROM lines l
JOIN cust c ON c.customer_id = l.customer_id AND c.name = l.customer_name
           AND c.city = l.customer_city AND c.country = l.customer_country
JOIN emp e ON e.personnel_id = l.personnel_id
JOIN shp s ON s.shipper_id = l.shipper_id
JOIN mon mo ON mo.year = year(l.order_date) AND mo.month = month(l.order_date)
