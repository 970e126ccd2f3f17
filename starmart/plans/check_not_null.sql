-- Required columns that are null in a current source row (only src_order and src_order_details
-- and the customer name can be null in these extracts; the rest are checked alike).
, nn AS (
    SELECT 'src_customer' AS table_name, CAST(customer_id AS VARCHAR) AS row_key,
           unnest(list_filter([CASE WHEN company_name IS NULL THEN 'company_name' END,
                               CASE WHEN contact_person IS NULL THEN 'contact_person' END,
                               CASE WHEN position IS NULL THEN 'position' END,
                               CASE WHEN address IS NULL THEN 'address' END,
                               CASE WHEN city IS NULL THEN 'city' END,
                               CASE WHEN region IS NULL THEN 'region' END,
                               CASE WHEN postal_code IS NULL THEN 'postal_code' END,
                               CASE WHEN country IS NULL THEN 'country' END], lambda x: x IS NOT NULL)) AS column_name
    FROM cur_customer
    UNION ALL
    SELECT 'src_product', CAST(product_id AS VARCHAR),
           unnest(list_filter([CASE WHEN unit IS NULL THEN 'unit' END,
                               CASE WHEN unit_price IS NULL THEN 'unit_price' END,
                               CASE WHEN stock_quantity IS NULL THEN 'stock_quantity' END,
                               CASE WHEN stock_unit IS NULL THEN 'stock_unit' END,
                               CASE WHEN minimum_quantity IS NULL THEN 'minimum_quantity' END,
                               CASE WHEN discontinued IS NULL THEN 'discontinued' END,
                               CASE WHEN product IS NULL THEN 'product' END], lambda x: x IS NOT NULL))
    FROM cur_product
    UNION ALL
    SELECT 'src_order', CAST(order_id AS VARCHAR),
           unnest(list_filter([CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                               CASE WHEN personnel_id IS NULL THEN 'personnel_id' END,
                               CASE WHEN receiver IS NULL THEN 'receiver' END,
                               CASE WHEN shipper_id IS NULL THEN 'shipper_id' END,
                               CASE WHEN order_date IS NULL THEN 'order_date' END,
                               CASE WHEN required_date IS NULL THEN 'required_date' END,
                               CASE WHEN shipped_date IS NULL THEN 'shipped_date' END,
                               CASE WHEN freight_cost IS NULL THEN 'freight_cost' END], lambda x: x IS NOT NULL))
    FROM cur_order
    UNION ALL
    SELECT 'src_order_details', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR),
           unnest(list_filter([CASE WHEN price_per_unit IS NULL THEN 'price_per_unit' END,
                               CASE WHEN quantity IS NULL THEN 'quantity' END,
                               CASE WHEN discount IS NULL THEN 'discount' END], lambda x: x IS NOT NULL))
    FROM cur_line
)
SELECT DISTINCT table_name, row_key, column_name FROM nn
