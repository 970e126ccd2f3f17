-- Current values outside their allowed range; a null value passes.
, r AS (
    SELECT 'src_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key,
           'freight_cost' AS column_name, CAST(freight_cost AS BIGINT) AS value
    FROM cur_order WHERE freight_cost < 0
    UNION ALL SELECT 'src_order_details', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR),
           'price_per_unit', price_per_unit FROM cur_line WHERE price_per_unit <= 0
    UNION ALL SELECT 'src_order_details', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR),
           'quantity', quantity FROM cur_line WHERE quantity <= 0
    UNION ALL SELECT 'src_order_details', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR),
           'discount', discount FROM cur_line WHERE discount < 0 OR discount > 100
)
SELECT DISTINCT table_name, row_key, column_name, value FROM r
