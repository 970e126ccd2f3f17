-- Product dimension at order-line grain, numbered in (order_id, product_id) order.
SELECT row_number() OVER (ORDER BY order_id, product_id) AS id, product_id, product AS name,
       order_id, supplier_id, supplier_name AS supplier, supplier_city AS city,
       supplier_country AS country, quantity, category_id, category_name AS category
FROM lines
