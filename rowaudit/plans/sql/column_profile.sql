-- per content column: NULLs, NaNs, blanks, distinct values and range
SELECT 'record_id', count(*) FILTER (WHERE record_id IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(record_id, ' ') = '')::BIGINT, count(DISTINCT record_id)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(record_id), max(record_id) FROM timesheets
UNION ALL SELECT 'employee_id', count(*) FILTER (WHERE employee_id IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(employee_id, ' ') = '')::BIGINT, count(DISTINCT employee_id)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(employee_id), max(employee_id) FROM timesheets
UNION ALL SELECT 'employee_name', count(*) FILTER (WHERE employee_name IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(employee_name, ' ') = '')::BIGINT, count(DISTINCT employee_name)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(employee_name), max(employee_name) FROM timesheets
UNION ALL SELECT 'campus', count(*) FILTER (WHERE campus IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(campus, ' ') = '')::BIGINT, count(DISTINCT campus)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(campus), max(campus) FROM timesheets
UNION ALL SELECT 'department', count(*) FILTER (WHERE department IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(department, ' ') = '')::BIGINT, count(DISTINCT department)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(department), max(department) FROM timesheets
UNION ALL SELECT 'pay_period_end', count(*) FILTER (WHERE pay_period_end IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(pay_period_end, ' ') = '')::BIGINT, count(DISTINCT pay_period_end)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(pay_period_end), max(pay_period_end) FROM timesheets
UNION ALL SELECT 'hours_worked' AS column_name, count(*) FILTER (WHERE hours_worked IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE isnan(hours_worked))::BIGINT AS nan_count, NULL::BIGINT AS blank_count,
       count(DISTINCT CASE WHEN NOT isnan(hours_worked) THEN hours_worked END)::BIGINT AS distinct_count,
       min(CASE WHEN NOT isnan(hours_worked) THEN hours_worked END) AS min_number, max(CASE WHEN NOT isnan(hours_worked) THEN hours_worked END) AS max_number,
       NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM timesheets
UNION ALL SELECT 'hourly_rate' AS column_name, count(*) FILTER (WHERE hourly_rate IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE isnan(hourly_rate))::BIGINT AS nan_count, NULL::BIGINT AS blank_count,
       count(DISTINCT CASE WHEN NOT isnan(hourly_rate) THEN hourly_rate END)::BIGINT AS distinct_count,
       min(CASE WHEN NOT isnan(hourly_rate) THEN hourly_rate END) AS min_number, max(CASE WHEN NOT isnan(hourly_rate) THEN hourly_rate END) AS max_number,
       NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM timesheets
UNION ALL SELECT 'calculated_pay' AS column_name, count(*) FILTER (WHERE calculated_pay IS NULL)::BIGINT AS null_count,
       count(*) FILTER (WHERE isnan(calculated_pay))::BIGINT AS nan_count, NULL::BIGINT AS blank_count,
       count(DISTINCT CASE WHEN NOT isnan(calculated_pay) THEN calculated_pay END)::BIGINT AS distinct_count,
       min(CASE WHEN NOT isnan(calculated_pay) THEN calculated_pay END) AS min_number, max(CASE WHEN NOT isnan(calculated_pay) THEN calculated_pay END) AS max_number,
       NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM timesheets
UNION ALL SELECT 'pay_status', count(*) FILTER (WHERE pay_status IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(pay_status, ' ') = '')::BIGINT, count(DISTINCT pay_status)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(pay_status), max(pay_status) FROM timesheets
UNION ALL SELECT 'submitted_date', count(*) FILTER (WHERE submitted_date IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(submitted_date, ' ') = '')::BIGINT, count(DISTINCT submitted_date)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(submitted_date), max(submitted_date) FROM timesheets
UNION ALL SELECT 'approved_date', count(*) FILTER (WHERE approved_date IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(approved_date, ' ') = '')::BIGINT, count(DISTINCT approved_date)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(approved_date), max(approved_date) FROM timesheets
UNION ALL SELECT 'supervisor_id', count(*) FILTER (WHERE supervisor_id IS NULL)::BIGINT, NULL::BIGINT,
       count(*) FILTER (WHERE rtrim(supervisor_id, ' ') = '')::BIGINT, count(DISTINCT supervisor_id)::BIGINT, NULL::DOUBLE, NULL::DOUBLE,
       min(supervisor_id), max(supervisor_id) FROM timesheets
