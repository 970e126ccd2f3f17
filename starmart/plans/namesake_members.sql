-- Names held by several products, customers or employees.
, k AS (SELECT DISTINCT 'product' AS kind, product AS name, product_id AS key FROM v_product
        UNION SELECT 'customer', company_name, customer_id FROM v_customer
        UNION SELECT 'employee', last_name, personnel_id FROM v_personnel)
SELECT kind, name, CAST(count(*) AS BIGINT) AS members FROM k GROUP BY kind, name HAVING count(*) > 1
