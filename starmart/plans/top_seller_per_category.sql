-- Report f: per category, the employee last names with the most units, ties kept.
, q AS (SELECT category_name AS category, last_name, sum(quantity) AS quant
        FROM lines GROUP BY category_name, last_name)
SELECT category, last_name, CAST(quant AS BIGINT) AS max_quantity
FROM q
QUALIFY quant = max(quant) OVER (PARTITION BY category)
