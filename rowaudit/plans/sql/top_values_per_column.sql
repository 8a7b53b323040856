-- ten most frequent values per categorical column, NULL counted as a value and ranked last on ties
WITH v AS (
  SELECT 'campus' AS column_name, campus AS value FROM timesheets
  UNION ALL SELECT 'department', department FROM timesheets
  UNION ALL SELECT 'pay_status', pay_status FROM timesheets
  UNION ALL SELECT 'employee_id', employee_id FROM timesheets
  UNION ALL SELECT 'supervisor_id', supervisor_id FROM timesheets
), c AS (SELECT column_name, value, count(*)::BIGINT AS rows FROM v GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS rk FROM c)
SELECT column_name, CAST(rk AS INTEGER) AS value_rank, value, rows FROM r WHERE rk <= 10
