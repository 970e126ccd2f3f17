-- Current rows whose non-null reference names a key absent from the parent extract.
, fk AS (
    SELECT 'src_product' AS table_name, 'supplier_id' AS column_name,
           CAST(product_id AS VARCHAR) AS row_key, supplier_id AS missing_key
    FROM cur_product WHERE supplier_id NOT IN (SELECT supplier_id FROM src_supplier)
    UNION ALL SELECT 'src_product', 'category_id', CAST(product_id AS VARCHAR), category_id
    FROM cur_product WHERE category_id NOT IN (SELECT category_id FROM src_category)
    UNION ALL SELECT 'src_order', 'customer_id', CAST(order_id AS VARCHAR), customer_id
    FROM cur_order WHERE customer_id NOT IN (SELECT customer_id FROM src_customer)
    UNION ALL SELECT 'src_order', 'personnel_id', CAST(order_id AS VARCHAR), personnel_id
    FROM cur_order WHERE personnel_id NOT IN (SELECT personnel_id FROM src_personnel)
    UNION ALL SELECT 'src_order', 'shipper_id', CAST(order_id AS VARCHAR), shipper_id
    FROM cur_order WHERE shipper_id NOT IN (SELECT shipper_id FROM src_shipper)
    UNION ALL SELECT 'src_order_details', 'order_id',
           CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR), order_id
    FROM cur_line WHERE order_id NOT IN (SELECT order_id FROM src_order)
    UNION ALL SELECT 'src_order_details', 'product_id',
           CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR), product_id
    FROM cur_line WHERE product_id NOT IN (SELECT product_id FROM src_product)
)
SELECT DISTINCT table_name, column_name, row_key, missing_key FROM fk
