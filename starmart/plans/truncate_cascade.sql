-- Row counts after emptying dim_customer and the facts that reference it.
, months AS (SELECT DISTINCT year(d) AS y, month(d) AS m
             FROM (SELECT order_date AS d FROM lines UNION ALL SELECT shipped_date FROM lines)),
s AS (
    SELECT 'dim_product' AS table_name, count(*) AS row_count FROM lines
    UNION ALL SELECT 'dim_customer', 0
    UNION ALL SELECT 'dim_personnel', count(*) FROM (SELECT DISTINCT personnel_id, last_name, first_name FROM lines)
    UNION ALL SELECT 'dim_shipper', count(*) FROM (SELECT DISTINCT shipper_id, shipper_name FROM lines)
    UNION ALL SELECT 'dim_time', count(*) FROM months
    UNION ALL SELECT 'fact_turnover', 0
    UNION ALL SELECT 'fact_freight_cost', 0
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM s
