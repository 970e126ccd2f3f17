-- Turnover per year, quarter and month of the order with quarter, year and grand subtotals.
, m AS (SELECT CAST(year(order_date) AS INTEGER) AS year,
               CAST((month(order_date) - 1) // 3 + 1 AS INTEGER) AS quarter,
               CAST(month(order_date) AS INTEGER) AS month, turnover FROM lines)
SELECT year, quarter, month, CAST(sum(turnover) AS DECIMAL(25,2)) AS total_turnover
FROM m GROUP BY ROLLUP (year, quarter, month)
