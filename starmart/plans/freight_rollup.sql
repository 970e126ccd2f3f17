-- Report e: freight per shipper name and customer country, each order once.
, o AS (SELECT DISTINCT order_id, shipper_name, customer_country, freight_cost FROM lines)
SELECT shipper_name, customer_country AS country,
       CAST(sum(freight_cost) AS DECIMAL(25,2)) AS total_cost
FROM o GROUP BY ROLLUP (shipper_name, customer_country)
