-- Per category and overall: integer-rule turnover, percentage turnover, and the gap.
SELECT category_name AS category, CAST(sum(turnover) AS DECIMAL(25,2)) AS turnover_truncate,
       CAST(sum(turnover_percent) AS DECIMAL(25,2)) AS turnover_percent,
       CAST(sum(turnover) - sum(turnover_percent) AS DECIMAL(26,2)) AS gap
FROM lines GROUP BY ROLLUP (category_name)
