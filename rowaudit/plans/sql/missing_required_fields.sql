-- rows without a rate (NULL or NaN) or a campus (NULL, '' or only spaces)
SELECT row_id, record_id, employee_id, campus, hourly_rate
FROM timesheets
WHERE hourly_rate IS NULL OR isnan(hourly_rate) OR campus IS NULL OR rtrim(campus, ' ') = ''
