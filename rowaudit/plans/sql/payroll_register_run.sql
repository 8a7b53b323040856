-- paid sheets, flagged ones among them, and totals per employee and pay period
WITH dup AS (
  SELECT record_id FROM timesheets WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
), paid AS (
  SELECT *,
    (campus IS NULL OR rtrim(campus, ' ') = '' OR hours_worked <= 0 OR hours_worked > 40 OR hourly_rate < 7.25
     OR coalesce(approved_date < submitted_date, false)
     OR campus NOT IN (SELECT campus FROM valid_campuses WHERE campus IS NOT NULL)) AS flagged
  FROM timesheets
  WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM dup) AND pay_status = 'Approved'
    AND employee_id IS NOT NULL AND pay_period_end IS NOT NULL
    AND NOT isnan(hours_worked) AND NOT isnan(hourly_rate) AND NOT isnan(calculated_pay)
    AND abs(calculated_pay - (hours_worked * hourly_rate)) <= 0.02
)
SELECT employee_id, pay_period_end, count(*) AS sheets, count(*) FILTER (flagged) AS flagged_sheets,
       round(sum(hours_worked::DECIMAL(38, 12)), 6)::DOUBLE AS total_hours,
       round(sum(calculated_pay::DECIMAL(38, 12)), 6)::DOUBLE AS total_pay
FROM paid GROUP BY employee_id, pay_period_end
