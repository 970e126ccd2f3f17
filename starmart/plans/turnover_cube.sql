-- Report b: turnover by product name, order month and customer country, all grouping sets.
, t AS (SELECT product AS name, CAST(month(order_date) AS INTEGER) AS month,
               customer_country AS country, turnover FROM lines)
SELECT name, month, country, CAST(sum(turnover) AS DECIMAL(25,2)) AS total_turnover
FROM t GROUP BY CUBE (name, month, country)
