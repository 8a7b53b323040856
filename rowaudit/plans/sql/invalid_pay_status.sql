-- non-NULL status that is not exactly one of the four states
SELECT row_id, record_id, employee_id, pay_status
FROM timesheets
WHERE pay_status IS NOT NULL AND pay_status NOT IN ('Approved', 'Pending', 'Rejected', 'Processing')
