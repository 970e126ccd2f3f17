-- Report c: turnover per category and order month, category subtotals and a grand total.
, t AS (SELECT category_name AS category, CAST(month(order_date) AS INTEGER) AS month, turnover FROM lines)
SELECT category, month, CAST(sum(turnover) AS DECIMAL(25,2)) AS total_turnover
FROM t GROUP BY ROLLUP (category, month)
