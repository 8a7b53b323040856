-- timesheets whose present rate differs from the current contracted rate by more than 0.01
WITH cur AS (
  SELECT employee_id, standard_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn FROM employees) WHERE rn = 1
)
SELECT t.row_id, t.employee_id, t.hourly_rate, c.standard_rate, t.hourly_rate - c.standard_rate AS rate_difference
FROM timesheets t JOIN cur c ON t.employee_id = c.employee_id
WHERE t.hourly_rate IS NOT NULL AND NOT isnan(t.hourly_rate) AND c.standard_rate IS NOT NULL
  AND abs(t.hourly_rate - c.standard_rate) > 0.01
