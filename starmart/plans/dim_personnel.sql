-- Employees with at least one loaded line, numbered by personnel_id.
SELECT row_number() OVER (ORDER BY personnel_id, last_name, first_name) AS id, personnel_id, last_name, first_name
FROM (SELECT DISTINCT personnel_id, last_name, first_name FROM lines)
