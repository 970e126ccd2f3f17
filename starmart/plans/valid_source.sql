-- Valid source model and denormalized order lines, computed straight from the raw extracts.
-- Shared prefix of the reference SQL of every query that reads the valid source or the
-- warehouse; each query's own file continues this WITH list with its final SELECT.
WITH RECURSIVE
cur_category AS (SELECT DISTINCT * FROM src_category),
cur_shipper AS (SELECT DISTINCT * FROM src_shipper),
cur_personnel AS (SELECT DISTINCT * FROM src_personnel),
cur_supplier AS (SELECT DISTINCT * FROM src_supplier),
cur_product AS (SELECT DISTINCT * FROM src_product),
cur_customer AS (
    SELECT * FROM (SELECT DISTINCT * FROM src_customer)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC) = 1
),
cur_order AS (
    SELECT * FROM (SELECT DISTINCT * FROM src_order)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
),
cur_line AS (
    SELECT * FROM (SELECT DISTINCT * FROM src_order_details)
    QUALIFY rank() OVER (PARTITION BY order_id, product_id ORDER BY ingested_at DESC) = 1
),
line_conflict AS (
    SELECT order_id, product_id FROM cur_line GROUP BY order_id, product_id HAVING count(*) > 1
),
-- Rows breaking a rule of their own (not null, key, reference, range, date order).
bad_category AS (
    SELECT category_id AS k FROM cur_category
    WHERE category_id IS NULL OR category_name IS NULL OR description IS NULL
),
bad_shipper AS (SELECT shipper_id AS k FROM cur_shipper WHERE shipper_id IS NULL OR company_name IS NULL),
bad_supplier AS (
    SELECT supplier_id AS k FROM cur_supplier
    WHERE supplier_id IS NULL OR company_name IS NULL OR contact_person IS NULL OR position IS NULL
       OR address IS NULL OR city IS NULL OR region IS NULL OR postal_code IS NULL OR country IS NULL
),
bad_customer AS (
    SELECT customer_id AS k FROM cur_customer
    WHERE customer_id IS NULL OR company_name IS NULL OR contact_person IS NULL OR position IS NULL
       OR address IS NULL OR city IS NULL OR region IS NULL OR postal_code IS NULL OR country IS NULL
       OR ingested_at IS NULL
),
own_bad_personnel AS (
    SELECT personnel_id AS k FROM cur_personnel p
    WHERE personnel_id IS NULL OR last_name IS NULL OR first_name IS NULL OR position IS NULL
       OR address IS NULL OR city IS NULL OR region IS NULL OR postal_code IS NULL OR country IS NULL
       OR (supervisor_id IS NOT NULL AND supervisor_id <> personnel_id
           AND supervisor_id NOT IN (SELECT personnel_id FROM src_personnel))
),
-- Rejection runs down the hierarchy: below a rejected supervisor everyone is rejected.
bad_personnel(k) AS (
    SELECT k FROM own_bad_personnel
    UNION
    SELECT p.personnel_id FROM cur_personnel p JOIN bad_personnel b
      ON p.supervisor_id = b.k AND p.supervisor_id <> p.personnel_id
),
v_category AS (SELECT * FROM cur_category WHERE category_id NOT IN (SELECT k FROM bad_category)),
v_shipper AS (SELECT * FROM cur_shipper WHERE shipper_id NOT IN (SELECT k FROM bad_shipper)),
v_supplier AS (SELECT * FROM cur_supplier WHERE supplier_id NOT IN (SELECT k FROM bad_supplier)),
v_customer AS (SELECT * FROM cur_customer WHERE customer_id NOT IN (SELECT k FROM bad_customer)),
v_personnel AS (SELECT * FROM cur_personnel WHERE personnel_id NOT IN (SELECT k FROM bad_personnel)),
v_product AS (
    SELECT * FROM cur_product
    WHERE product_id IS NOT NULL AND supplier_id IS NOT NULL AND category_id IS NOT NULL
      AND product IS NOT NULL AND unit IS NOT NULL AND unit_price IS NOT NULL
      AND stock_quantity IS NOT NULL AND stock_unit IS NOT NULL AND minimum_quantity IS NOT NULL
      AND discontinued IS NOT NULL
      AND supplier_id IN (SELECT supplier_id FROM v_supplier)
      AND category_id IN (SELECT category_id FROM v_category)
),
v_order AS (
    SELECT * FROM cur_order
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND personnel_id IS NOT NULL
      AND receiver IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL
      AND postal_code IS NOT NULL AND country IS NOT NULL AND shipper_id IS NOT NULL
      AND order_date IS NOT NULL AND required_date IS NOT NULL AND shipped_date IS NOT NULL
      AND freight_cost IS NOT NULL AND ingested_at IS NOT NULL
      AND freight_cost >= 0 AND required_date >= order_date AND shipped_date >= order_date
      AND customer_id IN (SELECT customer_id FROM v_customer)
      AND personnel_id IN (SELECT personnel_id FROM v_personnel)
      AND shipper_id IN (SELECT shipper_id FROM v_shipper)
),
v_line AS (
    SELECT l.* FROM cur_line l
    WHERE l.order_id IS NOT NULL AND l.product_id IS NOT NULL AND l.price_per_unit IS NOT NULL
      AND l.quantity IS NOT NULL AND l.discount IS NOT NULL AND l.ingested_at IS NOT NULL
      AND l.price_per_unit > 0 AND l.quantity > 0 AND l.discount BETWEEN 0 AND 100
      AND NOT EXISTS (SELECT 1 FROM line_conflict c
                      WHERE c.order_id = l.order_id AND c.product_id = l.product_id)
      AND l.order_id IN (SELECT order_id FROM v_order)
      AND l.product_id IN (SELECT product_id FROM v_product)
),
lines AS (
    SELECT l.order_id, l.product_id, l.price_per_unit, l.quantity, l.discount,
           o.order_date, o.shipped_date, o.freight_cost,
           c.customer_id, c.company_name AS customer_name, c.city AS customer_city,
           c.country AS customer_country,
           e.personnel_id, e.first_name, e.last_name,
           s.shipper_id, s.company_name AS shipper_name,
           p.product, k.category_id, k.category_name,
           u.supplier_id, u.company_name AS supplier_name, u.city AS supplier_city,
           u.country AS supplier_country,
           CAST(CAST(l.price_per_unit AS BIGINT) * l.quantity * (1 - l.discount // 100)
                AS DECIMAL(15,2)) AS turnover,
           CAST(CAST(CAST(l.price_per_unit AS BIGINT) * l.quantity * (100 - l.discount)
                     AS DECIMAL(22,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(15,2)) AS turnover_percent
    FROM v_line l
    JOIN v_order o ON o.order_id = l.order_id
    JOIN v_product p ON p.product_id = l.product_id
    JOIN v_category k ON k.category_id = p.category_id
    JOIN v_supplier u ON u.supplier_id = p.supplier_id
    JOIN v_customer c ON c.customer_id = o.customer_id
    JOIN v_personnel e ON e.personnel_id = o.personnel_id
    JOIN v_shipper s ON s.shipper_id = o.shipper_id
)
