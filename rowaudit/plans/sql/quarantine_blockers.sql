-- rows held by a stop-ship rule, with the rules in order
WITH dup AS (
  SELECT record_id FROM timesheets WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
), f AS (
  SELECT t.*,
    coalesce(t.record_id IN (SELECT record_id FROM dup), false) AS f1,
    (t.hourly_rate IS NULL OR isnan(t.hourly_rate) OR t.campus IS NULL OR rtrim(t.campus, ' ') = '') AS f2,
    coalesce(NOT isnan(t.hours_worked) AND (t.hours_worked <= 0 OR t.hours_worked > 40), false) AS f3,
    coalesce(NOT isnan(t.hourly_rate) AND t.hourly_rate < 7.25, false) AS f4,
    coalesce(NOT isnan(t.hours_worked) AND NOT isnan(t.hourly_rate) AND NOT isnan(t.calculated_pay)
             AND abs(t.calculated_pay - (t.hours_worked * t.hourly_rate)) > 0.02, false) AS f5,
    coalesce(t.approved_date < t.submitted_date, false) AS f6,
    (t.campus IS NOT NULL AND t.campus NOT IN (SELECT campus FROM valid_campuses WHERE campus IS NOT NULL)) AS f7,
    coalesce(t.pay_status NOT IN ('Approved', 'Pending', 'Rejected', 'Processing'), false) AS f8
  FROM timesheets t
), b AS (
  SELECT row_id, record_id,
    list_filter([CASE WHEN record_id IS NULL THEN 'null_record_id' END, CASE WHEN f1 THEN 'duplicate_record_id' END,
                 CASE WHEN (hourly_rate IS NULL OR isnan(hourly_rate)) THEN 'missing_hourly_rate' END,
                 CASE WHEN NOT coalesce(NOT isnan(hours_worked) AND NOT isnan(hourly_rate)
                     AND NOT isnan(calculated_pay) AND abs(calculated_pay - (hours_worked * hourly_rate)) <= 0.02, false)
                 THEN 'pay_not_reconciled' END], lambda x: x IS NOT NULL) AS blockers
  FROM f
)
SELECT row_id, record_id, blockers FROM b WHERE len(blockers) > 0
