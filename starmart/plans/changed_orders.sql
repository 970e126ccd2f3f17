-- Orders delivered in more than one distinct version, and the columns that differ.
WITH v AS (SELECT DISTINCT * FROM src_order),
k AS (
    SELECT order_id, count(*) AS versions, min(ingested_at) AS first_ingested_at,
           max(ingested_at) AS last_ingested_at,
           list_sort(list_filter([
               CASE WHEN count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), '<null>')) > 1 THEN 'customer_id' END,
               CASE WHEN count(DISTINCT coalesce(CAST(personnel_id AS VARCHAR), '<null>')) > 1 THEN 'personnel_id' END,
               CASE WHEN count(DISTINCT coalesce(receiver, '<null>')) > 1 THEN 'receiver' END,
               CASE WHEN count(DISTINCT coalesce(address, '<null>')) > 1 THEN 'address' END,
               CASE WHEN count(DISTINCT coalesce(city, '<null>')) > 1 THEN 'city' END,
               CASE WHEN count(DISTINCT coalesce(region, '<null>')) > 1 THEN 'region' END,
               CASE WHEN count(DISTINCT coalesce(postal_code, '<null>')) > 1 THEN 'postal_code' END,
               CASE WHEN count(DISTINCT coalesce(country, '<null>')) > 1 THEN 'country' END,
               CASE WHEN count(DISTINCT coalesce(CAST(shipper_id AS VARCHAR), '<null>')) > 1 THEN 'shipper_id' END,
               CASE WHEN count(DISTINCT coalesce(CAST(order_date AS VARCHAR), '<null>')) > 1 THEN 'order_date' END,
               CASE WHEN count(DISTINCT coalesce(CAST(required_date AS VARCHAR), '<null>')) > 1 THEN 'required_date' END,
               CASE WHEN count(DISTINCT coalesce(CAST(shipped_date AS VARCHAR), '<null>')) > 1 THEN 'shipped_date' END,
               CASE WHEN count(DISTINCT coalesce(CAST(freight_cost AS VARCHAR), '<null>')) > 1 THEN 'freight_cost' END
           ], lambda x: x IS NOT NULL)) AS changed_columns
    FROM v GROUP BY order_id
)
SELECT order_id, CAST(versions AS BIGINT) AS versions, first_ingested_at, last_ingested_at, changed_columns
FROM k WHERE versions > 1
