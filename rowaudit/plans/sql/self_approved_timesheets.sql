-- timesheets whose approver id the employee held on the approval day
SELECT row_id, record_id, employee_id, supervisor_id, approved_date, calculated_pay
FROM timesheets t
WHERE EXISTS (
  SELECT 1 FROM supervisor_accounts a
  WHERE a.supervisor_id = t.supervisor_id AND a.employee_id = t.employee_id
    AND regexp_full_match(t.approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND CAST(try_strptime(t.approved_date, '%Y-%m-%d') AS DATE) >= a.valid_from
    AND (a.valid_to IS NULL OR CAST(try_strptime(t.approved_date, '%Y-%m-%d') AS DATE) <= a.valid_to))
