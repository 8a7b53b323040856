-- employee and period groups with two or more distinct record_ids
SELECT employee_id, pay_period_end, count(DISTINCT record_id)::BIGINT AS records, count(*)::BIGINT AS rows
FROM timesheets WHERE employee_id IS NOT NULL AND pay_period_end IS NOT NULL
GROUP BY employee_id, pay_period_end HAVING count(DISTINCT record_id) >= 2
