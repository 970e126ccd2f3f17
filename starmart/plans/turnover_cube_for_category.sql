-- Report d: the turnover cube of report b within the category 'toys'.
, t AS (SELECT product AS product_name, CAST(month(order_date) AS INTEGER) AS month,
               customer_country AS country, turnover FROM lines WHERE category_name = 'toys')
SELECT product_name, month, country, CAST(sum(turnover) AS DECIMAL(25,2)) AS total_turnover
FROM t GROUP BY CUBE (product_name, month, country)
