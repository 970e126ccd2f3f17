-- Valid orders without any valid line.
SELECT order_id, customer_id, shipper_id, order_date, freight_cost FROM v_order
WHERE order_id NOT IN (SELECT order_id FROM v_line)
