-- pay discrepancy totals of mismatched rows per raw campus
SELECT campus, count(*)::BIGINT AS mismatch_rows, sum(hours_worked * hourly_rate) AS expected_total,
       sum(calculated_pay) AS paid_total, sum(calculated_pay - hours_worked * hourly_rate) AS variance_total
FROM timesheets
WHERE NOT isnan(hours_worked) AND NOT isnan(hourly_rate) AND NOT isnan(calculated_pay)
  AND abs(calculated_pay - (hours_worked * hourly_rate)) > 0.02
GROUP BY campus
