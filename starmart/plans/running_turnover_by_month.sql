-- Monthly turnover by order month with the running total.
, m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
               sum(turnover) AS t FROM lines GROUP BY ALL)
SELECT year, month, CAST(t AS DECIMAL(25,2)) AS total_turnover,
       CAST(sum(t) OVER (ORDER BY year, month) AS DECIMAL(25,2)) AS running_total
FROM m
