-- Per key of the new delivery: accepted into the valid source, or the rules it breaks.
, o AS (SELECT DISTINCT * FROM src_new_order),
o_broken(k, rule) AS (
    SELECT order_id, 'not_null' FROM o
    WHERE order_id IS NULL OR customer_id IS NULL OR personnel_id IS NULL OR receiver IS NULL OR address IS NULL
       OR city IS NULL OR region IS NULL OR postal_code IS NULL OR country IS NULL OR shipper_id IS NULL
       OR order_date IS NULL OR required_date IS NULL OR shipped_date IS NULL OR freight_cost IS NULL
    UNION SELECT order_id, 'range' FROM o WHERE freight_cost < 0
    UNION SELECT order_id, 'date_order' FROM o WHERE required_date < order_date OR shipped_date < order_date
    UNION SELECT order_id, 'primary_key' FROM o GROUP BY order_id HAVING count(*) > 1
    UNION SELECT order_id, 'primary_key' FROM o WHERE order_id IN (SELECT order_id FROM v_order)
    UNION SELECT order_id, 'foreign_key' FROM o
    WHERE customer_id NOT IN (SELECT customer_id FROM v_customer)
       OR personnel_id NOT IN (SELECT personnel_id FROM v_personnel)
       OR shipper_id NOT IN (SELECT shipper_id FROM v_shipper)
),
known AS (
    SELECT order_id FROM v_order
    UNION SELECT order_id FROM o WHERE order_id NOT IN (SELECT k FROM o_broken)
),
l AS (SELECT DISTINCT * FROM src_new_order_details),
l_broken(k, p, rule) AS (
    SELECT order_id, product_id, 'not_null' FROM l
    WHERE price_per_unit IS NULL OR quantity IS NULL OR discount IS NULL
    UNION SELECT order_id, product_id, 'range' FROM l
    WHERE price_per_unit <= 0 OR quantity <= 0 OR discount NOT BETWEEN 0 AND 100
    UNION SELECT order_id, product_id, 'primary_key' FROM l GROUP BY order_id, product_id HAVING count(*) > 1
    UNION SELECT l.order_id, l.product_id, 'primary_key' FROM l JOIN v_line USING (order_id, product_id)
    UNION SELECT order_id, product_id, 'foreign_key' FROM l
    WHERE order_id NOT IN (SELECT order_id FROM known) OR product_id NOT IN (SELECT product_id FROM v_product)
)
SELECT 'src_new_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key, count(rule) = 0 AS accepted,
       coalesce(list(rule ORDER BY rule) FILTER (WHERE rule IS NOT NULL), []) AS reasons
FROM (SELECT DISTINCT order_id FROM o) LEFT JOIN o_broken ON k = order_id GROUP BY order_id
UNION ALL
SELECT 'src_new_order_details', order_id || '|' || product_id, count(rule) = 0,
       coalesce(list(rule ORDER BY rule) FILTER (WHERE rule IS NOT NULL), [])
FROM (SELECT DISTINCT order_id, product_id FROM l)
LEFT JOIN l_broken ON k = order_id AND p = product_id
GROUP BY order_id, product_id
