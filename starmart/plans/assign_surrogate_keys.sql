-- Dense ids from 1 for the order lines in (order_id, product_id) order.
SELECT order_id, product_id, row_number() OVER (ORDER BY order_id, product_id) AS id FROM lines
