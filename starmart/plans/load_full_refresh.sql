-- Row counts of the seven warehouse tables and the totals of the two facts.
, months AS (SELECT DISTINCT year(d) AS y, month(d) AS m
             FROM (SELECT order_date AS d FROM lines UNION ALL SELECT shipped_date FROM lines)),
s AS (
    SELECT 'dim_product' AS table_name, count(*) AS row_count, NULL AS total FROM lines
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM (SELECT DISTINCT customer_id, customer_name,
           customer_city, customer_country FROM lines)
    UNION ALL SELECT 'dim_personnel', count(*), NULL FROM (SELECT DISTINCT personnel_id, last_name, first_name FROM lines)
    UNION ALL SELECT 'dim_shipper', count(*), NULL FROM (SELECT DISTINCT shipper_id, shipper_name FROM lines)
    UNION ALL SELECT 'dim_time', count(*), NULL FROM months
    UNION ALL SELECT 'fact_turnover', count(*), sum(turnover) FROM lines
    UNION ALL SELECT 'fact_freight_cost', count(*), sum(freight_cost)
    FROM (SELECT DISTINCT order_id, freight_cost FROM lines)
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(total AS DECIMAL(25,2)) AS total FROM s
