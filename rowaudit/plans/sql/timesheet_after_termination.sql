-- timesheets whose valid pay-period date is after the current roster end date
WITH cur AS (
  SELECT employee_id, end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn FROM employees) WHERE rn = 1
)
SELECT t.row_id, t.employee_id, t.pay_period_end, c.end_date
FROM timesheets t JOIN cur c ON t.employee_id = c.employee_id
WHERE c.end_date IS NOT NULL AND regexp_full_match(t.pay_period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND CAST(try_strptime(t.pay_period_end, '%Y-%m-%d') AS DATE) > c.end_date
