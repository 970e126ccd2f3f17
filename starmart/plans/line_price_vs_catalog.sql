-- Per ordered product: lines, lines priced off the catalog, mean ratio of price to catalog price.
SELECT l.product_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE l.price_per_unit <> p.unit_price) AS BIGINT) AS off_catalog_lines,
       avg(CAST(l.price_per_unit AS DOUBLE) / p.unit_price) AS mean_price_ratio
FROM v_line l JOIN v_product p ON p.product_id = l.product_id
GROUP BY l.product_id
