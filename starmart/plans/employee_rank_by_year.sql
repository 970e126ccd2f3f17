-- Employees ranked by turnover within each order year, ties sharing a rank.
, e AS (SELECT CAST(year(order_date) AS INTEGER) AS year, personnel_id, last_name,
               CAST(sum(turnover) AS DECIMAL(25,2)) AS total_turnover
        FROM lines GROUP BY ALL)
SELECT year, personnel_id, last_name, total_turnover,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_turnover DESC) AS INTEGER) AS rank
FROM e
