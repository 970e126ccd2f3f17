-- Each order's freight divided among its lines by value, summed per category beside turnover.
, part AS (
    SELECT order_id, category_name, turnover,
           CAST(freight_cost AS DOUBLE) * (CAST(price_per_unit AS BIGINT) * quantity)
           / sum(CAST(price_per_unit AS BIGINT) * quantity) OVER (PARTITION BY order_id) AS freight
    FROM lines
)
SELECT category_name AS category, count(DISTINCT order_id) AS orders, sum(freight) AS freight,
       CAST(sum(turnover) AS DECIMAL(25,2)) AS total_turnover,
       CASE WHEN sum(turnover) <> 0 THEN sum(freight) / CAST(sum(turnover) AS DOUBLE) END AS freight_ratio
FROM part GROUP BY category_name
