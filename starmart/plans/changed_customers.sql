-- Customers delivered in more than one distinct version, and the columns that differ.
WITH v AS (SELECT DISTINCT * FROM src_customer),
k AS (
    SELECT customer_id, count(*) AS versions, min(ingested_at) AS first_ingested_at,
           max(ingested_at) AS last_ingested_at,
           list_sort(list_filter([
               CASE WHEN count(DISTINCT coalesce(company_name, '<null>')) > 1 THEN 'company_name' END,
               CASE WHEN count(DISTINCT coalesce(contact_person, '<null>')) > 1 THEN 'contact_person' END,
               CASE WHEN count(DISTINCT coalesce(position, '<null>')) > 1 THEN 'position' END,
               CASE WHEN count(DISTINCT coalesce(address, '<null>')) > 1 THEN 'address' END,
               CASE WHEN count(DISTINCT coalesce(city, '<null>')) > 1 THEN 'city' END,
               CASE WHEN count(DISTINCT coalesce(region, '<null>')) > 1 THEN 'region' END,
               CASE WHEN count(DISTINCT coalesce(postal_code, '<null>')) > 1 THEN 'postal_code' END,
               CASE WHEN count(DISTINCT coalesce(country, '<null>')) > 1 THEN 'country' END,
               CASE WHEN count(DISTINCT coalesce(phone, '<null>')) > 1 THEN 'phone' END,
               CASE WHEN count(DISTINCT coalesce(fax, '<null>')) > 1 THEN 'fax' END
           ], lambda x: x IS NOT NULL)) AS changed_columns
    FROM v GROUP BY customer_id
)
SELECT customer_id, CAST(versions AS BIGINT) AS versions, first_ingested_at, last_ingested_at, changed_columns
FROM k WHERE versions > 1
