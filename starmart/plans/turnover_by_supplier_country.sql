-- Turnover by supplier country and supplier name, with country subtotals and a grand total.
, s AS (SELECT supplier_country AS country, supplier_name AS supplier, turnover FROM lines)
SELECT country, supplier, CAST(sum(turnover) AS DECIMAL(25,2)) AS total_turnover
FROM s GROUP BY ROLLUP (country, supplier)
