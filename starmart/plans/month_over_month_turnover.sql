-- Per category and order month: turnover, the previous calendar month's turnover, the change.
, m AS (SELECT category_name AS category, CAST(year(order_date) AS INTEGER) AS year,
               CAST(month(order_date) AS INTEGER) AS month, sum(turnover) AS t
        FROM lines GROUP BY ALL)
SELECT a.category, a.year, a.month, CAST(a.t AS DECIMAL(25,2)) AS total_turnover,
       CAST(b.t AS DECIMAL(25,2)) AS prev_turnover, CAST(a.t - b.t AS DECIMAL(26,2)) AS change
FROM m a LEFT JOIN m b ON b.category = a.category
 AND b.year * 12 + b.month = a.year * 12 + a.month - 1
