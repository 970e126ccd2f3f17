-- One row per line key whose newest deliveries are a single distinct row.
WITH newest AS (
    SELECT * FROM (SELECT DISTINCT * FROM src_order_details)
    QUALIFY rank() OVER (PARTITION BY order_id, product_id ORDER BY ingested_at DESC) = 1
)
SELECT * FROM newest
QUALIFY count(*) OVER (PARTITION BY order_id, product_id) = 1
