-- Every (table, rule, key) that a current source row violates.
, rules AS (
    SELECT 'src_customer' AS table_name, CAST(customer_id AS VARCHAR) AS row_key,
           [CASE WHEN customer_id IS NULL OR company_name IS NULL OR contact_person IS NULL OR position IS NULL
                   OR address IS NULL OR city IS NULL OR region IS NULL OR postal_code IS NULL
                   OR country IS NULL THEN 'not_null' END] AS broken
    FROM cur_customer
    UNION ALL
    SELECT 'src_personnel', CAST(personnel_id AS VARCHAR),
           [CASE WHEN supervisor_id IS NOT NULL AND supervisor_id <> personnel_id
                  AND supervisor_id NOT IN (SELECT personnel_id FROM src_personnel) THEN 'self_reference' END,
            CASE WHEN last_name IS NULL OR first_name IS NULL OR position IS NULL OR address IS NULL
                   OR city IS NULL OR region IS NULL OR postal_code IS NULL OR country IS NULL THEN 'not_null' END]
    FROM cur_personnel
    UNION ALL
    SELECT 'src_product', CAST(product_id AS VARCHAR),
           [CASE WHEN supplier_id IS NULL OR category_id IS NULL OR product IS NULL OR unit IS NULL
                   OR unit_price IS NULL OR stock_quantity IS NULL OR stock_unit IS NULL
                   OR minimum_quantity IS NULL OR discontinued IS NULL THEN 'not_null' END,
            CASE WHEN supplier_id NOT IN (SELECT supplier_id FROM src_supplier)
                   OR category_id NOT IN (SELECT category_id FROM src_category) THEN 'foreign_key' END]
    FROM cur_product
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
            CASE WHEN required_date < order_date OR shipped_date < order_date THEN 'date_order' END]
    FROM cur_order
    UNION ALL
    SELECT 'src_order_details', CAST(l.order_id AS VARCHAR) || '|' || CAST(l.product_id AS VARCHAR),
           [CASE WHEN price_per_unit IS NULL OR quantity IS NULL OR discount IS NULL THEN 'not_null' END,
            CASE WHEN c.order_id IS NOT NULL THEN 'primary_key' END,
            CASE WHEN l.order_id NOT IN (SELECT order_id FROM src_order)
                   OR l.product_id NOT IN (SELECT product_id FROM src_product) THEN 'foreign_key' END,
            CASE WHEN price_per_unit <= 0 OR quantity <= 0 OR discount < 0 OR discount > 100 THEN 'range' END]
    FROM cur_line l LEFT JOIN line_conflict c ON c.order_id = l.order_id AND c.product_id = l.product_id
)
SELECT DISTINCT table_name, unnest(list_filter(broken, lambda x: x IS NOT NULL)) AS rule, row_key FROM rules
