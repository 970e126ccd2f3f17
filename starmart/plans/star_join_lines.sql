-- One wide row per turnover fact; the fact id is the line's rank in (order_id, product_id).
SELECT row_number() OVER (ORDER BY order_id, product_id) AS id, product AS product_name,
       category_name AS category, supplier_name AS supplier, customer_name,
       customer_country AS country, last_name, shipper_name,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       quantity, turnover
FROM lines
