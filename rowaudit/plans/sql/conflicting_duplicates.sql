-- repeated record_ids whose copies differ, with the differing columns in table order
WITH t AS (SELECT record_id, employee_id, employee_name, campus, department, pay_period_end, hours_worked, hourly_rate, calculated_pay, pay_status, submitted_date, approved_date, supervisor_id FROM timesheets WHERE record_id IS NOT NULL),
g AS (
  SELECT record_id, count(*)::BIGINT AS copies,
    (SELECT count(*) FROM (SELECT DISTINCT record_id, employee_id, employee_name, campus, department, pay_period_end, hours_worked, hourly_rate, calculated_pay, pay_status, submitted_date, approved_date, supervisor_id FROM t t2 WHERE t2.record_id = t.record_id))::BIGINT AS versions,
    list_filter([
  CASE WHEN count(DISTINCT coalesce(CAST(record_id AS VARCHAR), '<null>')) > 1 THEN 'record_id' END,
  CASE WHEN count(DISTINCT coalesce(CAST(employee_id AS VARCHAR), '<null>')) > 1 THEN 'employee_id' END,
  CASE WHEN count(DISTINCT coalesce(CAST(employee_name AS VARCHAR), '<null>')) > 1 THEN 'employee_name' END,
  CASE WHEN count(DISTINCT coalesce(CAST(campus AS VARCHAR), '<null>')) > 1 THEN 'campus' END,
  CASE WHEN count(DISTINCT coalesce(CAST(department AS VARCHAR), '<null>')) > 1 THEN 'department' END,
  CASE WHEN count(DISTINCT coalesce(CAST(pay_period_end AS VARCHAR), '<null>')) > 1 THEN 'pay_period_end' END,
  CASE WHEN count(DISTINCT coalesce(CAST(hours_worked AS VARCHAR), '<null>')) > 1 THEN 'hours_worked' END,
  CASE WHEN count(DISTINCT coalesce(CAST(hourly_rate AS VARCHAR), '<null>')) > 1 THEN 'hourly_rate' END,
  CASE WHEN count(DISTINCT coalesce(CAST(calculated_pay AS VARCHAR), '<null>')) > 1 THEN 'calculated_pay' END,
  CASE WHEN count(DISTINCT coalesce(CAST(pay_status AS VARCHAR), '<null>')) > 1 THEN 'pay_status' END,
  CASE WHEN count(DISTINCT coalesce(CAST(submitted_date AS VARCHAR), '<null>')) > 1 THEN 'submitted_date' END,
  CASE WHEN count(DISTINCT coalesce(CAST(approved_date AS VARCHAR), '<null>')) > 1 THEN 'approved_date' END,
  CASE WHEN count(DISTINCT coalesce(CAST(supervisor_id AS VARCHAR), '<null>')) > 1 THEN 'supervisor_id' END], lambda x: x IS NOT NULL) AS differing_columns
  FROM t GROUP BY record_id HAVING count(*) > 1
)
SELECT record_id, copies, versions, differing_columns FROM g WHERE versions > 1
