-- Valid products on no valid line.
SELECT p.product_id, p.product, c.category_name, p.discontinued
FROM v_product p JOIN v_category c ON c.category_id = p.category_id
WHERE p.product_id NOT IN (SELECT product_id FROM v_line)
