-- Employees whose supervisor is set, is not themselves, and names no employee.
SELECT personnel_id, supervisor_id FROM src_personnel
WHERE supervisor_id IS NOT NULL AND supervisor_id <> personnel_id
  AND supervisor_id NOT IN (SELECT personnel_id FROM src_personnel)
