-- The hundred product pairs found together on the most orders of a new delivery, as delivered.
WITH b AS (SELECT DISTINCT order_id, product_id FROM src_new_order_details),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, CAST(orders AS BIGINT) AS orders,
       CAST(orders AS DOUBLE) / (SELECT count(DISTINCT order_id) FROM b) AS support
FROM p ORDER BY orders DESC, product_a, product_b LIMIT 100
