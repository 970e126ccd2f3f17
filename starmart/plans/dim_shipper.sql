-- Shippers with at least one loaded line, numbered by shipper_id.
SELECT row_number() OVER (ORDER BY shipper_id, name) AS id, shipper_id, name
FROM (SELECT DISTINCT shipper_id, shipper_name AS name FROM lines)
