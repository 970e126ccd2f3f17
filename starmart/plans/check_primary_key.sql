-- Keys delivered more than once: rows with the key, and distinct rows among them.
WITH k AS (
    SELECT 'src_category' AS table_name, CAST(category_id AS VARCHAR) AS row_key, count(*) AS n,
           count(DISTINCT src_category) AS v FROM src_category GROUP BY 1, 2
    UNION ALL SELECT 'src_shipper', CAST(shipper_id AS VARCHAR), count(*), count(DISTINCT src_shipper)
    FROM src_shipper GROUP BY 1, 2
    UNION ALL SELECT 'src_personnel', CAST(personnel_id AS VARCHAR), count(*), count(DISTINCT src_personnel)
    FROM src_personnel GROUP BY 1, 2
    UNION ALL SELECT 'src_supplier', CAST(supplier_id AS VARCHAR), count(*), count(DISTINCT src_supplier)
    FROM src_supplier GROUP BY 1, 2
    UNION ALL SELECT 'src_product', CAST(product_id AS VARCHAR), count(*), count(DISTINCT src_product)
    FROM src_product GROUP BY 1, 2
    UNION ALL SELECT 'src_customer', CAST(customer_id AS VARCHAR), count(*), count(DISTINCT src_customer)
    FROM src_customer GROUP BY 1, 2
    UNION ALL SELECT 'src_order', CAST(order_id AS VARCHAR), count(*), count(DISTINCT src_order)
    FROM src_order GROUP BY 1, 2
    UNION ALL SELECT 'src_order_details', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR),
           count(*), count(DISTINCT src_order_details) FROM src_order_details GROUP BY 1, 2
)
SELECT table_name, row_key, CAST(n AS BIGINT) AS rows, CAST(v AS BIGINT) AS versions
FROM k WHERE n > 1
