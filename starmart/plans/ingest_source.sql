-- Per extract: rows delivered, valid current rows, and rejected distinct current rows.
, c AS (
    SELECT 'src_category' AS table_name, (SELECT count(*) FROM src_category) AS r,
           (SELECT count(*) FROM cur_category) AS cur, (SELECT count(*) FROM v_category) AS v
    UNION ALL SELECT 'src_shipper', (SELECT count(*) FROM src_shipper), (SELECT count(*) FROM cur_shipper),
           (SELECT count(*) FROM v_shipper)
    UNION ALL SELECT 'src_personnel', (SELECT count(*) FROM src_personnel), (SELECT count(*) FROM cur_personnel),
           (SELECT count(*) FROM v_personnel)
    UNION ALL SELECT 'src_supplier', (SELECT count(*) FROM src_supplier), (SELECT count(*) FROM cur_supplier),
           (SELECT count(*) FROM v_supplier)
    UNION ALL SELECT 'src_product', (SELECT count(*) FROM src_product), (SELECT count(*) FROM cur_product),
           (SELECT count(*) FROM v_product)
    UNION ALL SELECT 'src_customer', (SELECT count(*) FROM src_customer), (SELECT count(*) FROM cur_customer),
           (SELECT count(*) FROM v_customer)
    UNION ALL SELECT 'src_order', (SELECT count(*) FROM src_order), (SELECT count(*) FROM cur_order),
           (SELECT count(*) FROM v_order)
    UNION ALL SELECT 'src_order_details', (SELECT count(*) FROM src_order_details),
           (SELECT count(*) FROM cur_line), (SELECT count(*) FROM v_line)
)
SELECT table_name, CAST(r AS BIGINT) AS rows_read, CAST(v AS BIGINT) AS rows_valid,
       CAST(cur - v AS BIGINT) AS rows_rejected
FROM c
