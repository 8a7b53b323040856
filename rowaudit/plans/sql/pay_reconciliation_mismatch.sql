-- pay differing from hours x rate by more than 0.02 (unrounded), rounded half away from zero
SELECT row_id, record_id, employee_id, hours_worked, hourly_rate, calculated_pay,
       CAST(round(CAST(CAST(hours_worked * hourly_rate AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS expected_pay,
       CAST(round(CAST(CAST(calculated_pay - hours_worked * hourly_rate AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS variance
FROM timesheets
WHERE hours_worked IS NOT NULL AND hourly_rate IS NOT NULL AND calculated_pay IS NOT NULL
  AND NOT isnan(hours_worked) AND NOT isnan(hourly_rate) AND NOT isnan(calculated_pay)
  AND abs(calculated_pay - (hours_worked * hourly_rate)) > 0.02
