-- Per delivered extract and month of delivery: rows, exact copies, new and re-delivered keys.
WITH d AS (
    SELECT 'src_customer' AS table_name, CAST(customer_id AS VARCHAR) AS k,
           year(ingested_at) * 100 + month(ingested_at) AS ym, md5(CAST(src_customer AS VARCHAR)) AS h
    FROM src_customer
    UNION ALL SELECT 'src_order', CAST(order_id AS VARCHAR), year(ingested_at) * 100 + month(ingested_at),
           md5(CAST(src_order AS VARCHAR)) FROM src_order
    UNION ALL SELECT 'src_order_details', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR),
           year(ingested_at) * 100 + month(ingested_at), md5(CAST(src_order_details AS VARCHAR))
    FROM src_order_details
),
pk AS (SELECT table_name, k, ym, count(*) AS n, count(DISTINCT h) AS nd FROM d GROUP BY ALL),
f AS (SELECT table_name, k, min(ym) AS first FROM pk GROUP BY ALL)
SELECT pk.table_name, CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month,
       CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - nd) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE ym = first) AS BIGINT) AS new_keys,
       CAST(count(*) FILTER (WHERE ym > first) AS BIGINT) AS redelivered_keys
FROM pk JOIN f USING (table_name, k)
GROUP BY pk.table_name, ym
