-- Turnover per category, one column per quarter of the year, years pooled.
SELECT category_name AS category,
       CAST(sum(turnover) FILTER (WHERE month(order_date) BETWEEN 1 AND 3) AS DECIMAL(25,2)) AS q1,
       CAST(sum(turnover) FILTER (WHERE month(order_date) BETWEEN 4 AND 6) AS DECIMAL(25,2)) AS q2,
       CAST(sum(turnover) FILTER (WHERE month(order_date) BETWEEN 7 AND 9) AS DECIMAL(25,2)) AS q3,
       CAST(sum(turnover) FILTER (WHERE month(order_date) BETWEEN 10 AND 12) AS DECIMAL(25,2)) AS q4
FROM lines GROUP BY category_name
