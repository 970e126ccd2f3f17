-- Calendar months of all order and ship dates of loaded lines, numbered by (year, month).
, m AS (SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
        FROM (SELECT order_date AS d FROM lines UNION ALL SELECT shipped_date FROM lines))
SELECT row_number() OVER (ORDER BY year, month) AS id, month,
       CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter, year
FROM m
