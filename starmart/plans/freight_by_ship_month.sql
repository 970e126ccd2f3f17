-- Freight cost and number of orders per calendar month of shipping.
, o AS (SELECT DISTINCT order_id, shipped_date, freight_cost FROM lines)
SELECT CAST(year(shipped_date) AS INTEGER) AS year, CAST(month(shipped_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(freight_cost) AS DECIMAL(25,2)) AS total_cost
FROM o GROUP BY ALL
