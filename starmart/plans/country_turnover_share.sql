-- Turnover per customer country and its share of all turnover.
, c AS (SELECT customer_country AS country, sum(turnover) AS t FROM lines GROUP BY ALL)
SELECT country, CAST(t AS DECIMAL(25,2)) AS total_turnover,
       CAST(t AS DOUBLE) / CAST(sum(t) OVER () AS DOUBLE) AS share
FROM c
