-- Valid customers without a loaded line, with their number of valid orders.
SELECT c.customer_id, c.company_name, c.country,
       CAST((SELECT count(*) FROM v_order o WHERE o.customer_id = c.customer_id) AS BIGINT) AS orders
FROM v_customer c
WHERE c.customer_id NOT IN (SELECT customer_id FROM lines)
