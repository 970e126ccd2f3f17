-- One row per order: its newest delivery.
SELECT * FROM (SELECT DISTINCT * FROM src_order)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
