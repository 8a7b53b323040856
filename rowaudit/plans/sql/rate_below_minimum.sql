-- present rates strictly below 7.25
SELECT row_id, record_id, employee_id, hourly_rate
FROM timesheets
WHERE hourly_rate IS NOT NULL AND NOT isnan(hourly_rate) AND hourly_rate < 7.25
