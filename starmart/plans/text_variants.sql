-- Grouped text values of the valid source that differ only by case or surrounding blanks.
, v AS (
    SELECT 'src_customer' AS table_name, 'country' AS column_name, country AS value FROM v_customer
    UNION ALL SELECT 'src_customer', 'city', city FROM v_customer
    UNION ALL SELECT 'src_customer', 'company_name', company_name FROM v_customer
    UNION ALL SELECT 'src_supplier', 'country', country FROM v_supplier
    UNION ALL SELECT 'src_supplier', 'company_name', company_name FROM v_supplier
    UNION ALL SELECT 'src_product', 'product', product FROM v_product
    UNION ALL SELECT 'src_category', 'category_name', category_name FROM v_category
    UNION ALL SELECT 'src_personnel', 'last_name', last_name FROM v_personnel
    UNION ALL SELECT 'src_shipper', 'company_name', company_name FROM v_shipper
)
SELECT table_name, column_name, lower(trim(value)) AS folded,
       list_sort(list(DISTINCT value)) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM v WHERE value IS NOT NULL
GROUP BY table_name, column_name, lower(trim(value))
HAVING count(DISTINCT value) > 1
