-- every row: pay within 0.02 of hours x rate, all operands present
SELECT row_id, record_id,
       coalesce(hours_worked IS NOT NULL AND hourly_rate IS NOT NULL AND calculated_pay IS NOT NULL
                AND NOT isnan(hours_worked) AND NOT isnan(hourly_rate) AND NOT isnan(calculated_pay)
                AND abs(calculated_pay - (hours_worked * hourly_rate)) <= 0.02, false) AS pay_reconciles
FROM timesheets
