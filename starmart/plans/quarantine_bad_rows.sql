-- Each rejected key with all of its reasons, inherited rejection included.
, r AS (
    SELECT 'src_customer' AS table_name, CAST(customer_id AS VARCHAR) AS row_key,
           [CASE WHEN company_name IS NULL OR contact_person IS NULL OR position IS NULL OR address IS NULL
                   OR city IS NULL OR region IS NULL OR postal_code IS NULL OR country IS NULL
                 THEN 'not_null' END] AS reasons
    FROM cur_customer WHERE customer_id NOT IN (SELECT customer_id FROM v_customer)
    UNION ALL
    SELECT 'src_personnel', CAST(p.personnel_id AS VARCHAR),
           [CASE WHEN p.supervisor_id IS NOT NULL AND p.supervisor_id <> p.personnel_id
                  AND p.supervisor_id NOT IN (SELECT personnel_id FROM src_personnel) THEN 'self_reference' END,
            CASE WHEN p.last_name IS NULL OR p.first_name IS NULL OR p.position IS NULL OR p.address IS NULL
                   OR p.city IS NULL OR p.region IS NULL OR p.postal_code IS NULL OR p.country IS NULL
                 THEN 'not_null' END,
            CASE WHEN p.supervisor_id IS NOT NULL AND p.supervisor_id <> p.personnel_id
                  AND p.supervisor_id NOT IN (SELECT personnel_id FROM v_personnel) THEN 'parent_rejected' END]
    FROM cur_personnel p WHERE p.personnel_id NOT IN (SELECT personnel_id FROM v_personnel)
    UNION ALL
    SELECT 'src_product', CAST(product_id AS VARCHAR),
           [CASE WHEN supplier_id IS NULL OR category_id IS NULL OR product IS NULL OR unit IS NULL
                   OR unit_price IS NULL OR stock_quantity IS NULL OR stock_unit IS NULL
                   OR minimum_quantity IS NULL OR discontinued IS NULL THEN 'not_null' END,
            CASE WHEN supplier_id NOT IN (SELECT supplier_id FROM src_supplier)
                   OR category_id NOT IN (SELECT category_id FROM src_category) THEN 'foreign_key' END,
            CASE WHEN supplier_id NOT IN (SELECT supplier_id FROM v_supplier)
                   OR category_id NOT IN (SELECT category_id FROM v_category) THEN 'parent_rejected' END]
    FROM cur_product WHERE product_id NOT IN (SELECT product_id FROM v_product)
    UNION ALL
    SELECT 'src_order', CAST(order_id AS VARCHAR),
           [CASE WHEN customer_id IS NULL OR personnel_id IS NULL OR receiver IS NULL OR address IS NULL
                   OR city IS NULL OR region IS NULL OR postal_code IS NULL OR country IS NULL
                   OR shipper_id IS NULL OR order_date IS NULL OR required_date IS NULL
                   OR shipped_date IS NULL OR freight_cost IS NULL THEN 'not_null' END,
            CASE WHEN customer_id NOT IN (SELECT customer_id FROM src_customer)
                   OR personnel_id NOT IN (SELECT personnel_id FROM src_personnel)
                   OR shipper_id NOT IN (SELECT shipper_id FROM src_shipper) THEN 'foreign_key' END,
            CASE WHEN freight_cost < 0 THEN 'range' END,
            CASE WHEN required_date < order_date OR shipped_date < order_date THEN 'date_order' END,
            CASE WHEN customer_id NOT IN (SELECT customer_id FROM v_customer)
                   OR personnel_id NOT IN (SELECT personnel_id FROM v_personnel)
                   OR shipper_id NOT IN (SELECT shipper_id FROM v_shipper) THEN 'parent_rejected' END]
    FROM cur_order WHERE order_id NOT IN (SELECT order_id FROM v_order)
    UNION ALL
    SELECT 'src_order_details', CAST(l.order_id AS VARCHAR) || '|' || CAST(l.product_id AS VARCHAR),
           [CASE WHEN l.price_per_unit IS NULL OR l.quantity IS NULL OR l.discount IS NULL THEN 'not_null' END,
            CASE WHEN c.order_id IS NOT NULL THEN 'primary_key' END,
            CASE WHEN l.order_id NOT IN (SELECT order_id FROM src_order)
                   OR l.product_id NOT IN (SELECT product_id FROM src_product) THEN 'foreign_key' END,
            CASE WHEN l.price_per_unit <= 0 OR l.quantity <= 0 OR l.discount < 0 OR l.discount > 100
                 THEN 'range' END,
            CASE WHEN l.order_id NOT IN (SELECT order_id FROM v_order)
                   OR l.product_id NOT IN (SELECT product_id FROM v_product) THEN 'parent_rejected' END]
    FROM cur_line l LEFT JOIN line_conflict c ON c.order_id = l.order_id AND c.product_id = l.product_id
    WHERE NOT EXISTS (SELECT 1 FROM v_line v WHERE v.order_id = l.order_id AND v.product_id = l.product_id)
)
SELECT table_name, row_key,
       list_sort(list_distinct(flatten(list(list_filter(reasons, lambda x: x IS NOT NULL))))) AS reasons,
       CAST(count(*) AS BIGINT) AS versions
FROM r GROUP BY table_name, row_key
