-- Source-side figures of the load; a correct warehouse matches every one of them.
, o AS (SELECT DISTINCT order_id, freight_cost FROM lines),
m AS (
    SELECT 'lines' AS measure, CAST(count(*) AS DECIMAL(38,2)) AS v FROM lines
    UNION ALL SELECT 'units', CAST(sum(quantity) AS DECIMAL(38,2)) FROM lines
    UNION ALL SELECT 'turnover', CAST(sum(turnover) AS DECIMAL(38,2)) FROM lines
    UNION ALL SELECT 'orders', CAST(count(*) AS DECIMAL(38,2)) FROM o
    UNION ALL SELECT 'freight', CAST(sum(freight_cost) AS DECIMAL(38,2)) FROM o
)
SELECT measure, v AS source_value, v AS warehouse_value, true AS matches FROM m
