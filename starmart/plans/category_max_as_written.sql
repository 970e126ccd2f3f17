-- Report f as first written: source keys of the dimensions joined to surrogate keys of the
-- facts. Surrogates are dense ranks: lines by (order_id, product_id), employees by id.
, fact AS (SELECT row_number() OVER (ORDER BY order_id, product_id) AS product_key, personnel_id
           FROM lines),
emp_key AS (SELECT personnel_id, row_number() OVER (ORDER BY personnel_id) AS personnel_key
            FROM (SELECT DISTINCT personnel_id FROM lines)),
q AS (SELECT d.category_name AS category, e.last_name, sum(d.quantity) AS quant
      FROM fact f
      JOIN emp_key k ON k.personnel_id = f.personnel_id
      JOIN lines d ON d.product_id = f.product_key
      JOIN (SELECT DISTINCT personnel_id, last_name FROM lines) e ON e.personnel_id = k.personnel_key
      GROUP BY d.category_name, e.last_name)
SELECT category, min(last_name) AS last_name, CAST(max(quant) AS BIGINT) AS max_quantity
FROM q GROUP BY category
