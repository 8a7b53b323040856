-- timesheets whose non-NULL employee_id is not on the roster
SELECT row_id, record_id, employee_id FROM timesheets t
WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = t.employee_id)
