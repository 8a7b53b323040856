-- every result row of every check, numbered in report order
WITH f AS (
  SELECT 1 AS check_no, count(*)::DOUBLE AS gravity, record_id AS k, NULL::BIGINT AS row_id, record_id
  FROM timesheets GROUP BY record_id HAVING count(*) > 1
  UNION ALL SELECT 2, NULL, NULL, row_id, record_id FROM timesheets
  WHERE hourly_rate IS NULL OR isnan(hourly_rate) OR campus IS NULL OR rtrim(campus, ' ') = ''
  UNION ALL SELECT 3, NULL, NULL, row_id, record_id FROM timesheets
  WHERE NOT isnan(hours_worked) AND (hours_worked <= 0 OR hours_worked > 40)
  UNION ALL SELECT 4, NULL, NULL, row_id, record_id FROM timesheets WHERE hourly_rate < 7.25
  UNION ALL SELECT 5, abs(calculated_pay - (hours_worked * hourly_rate)), NULL, row_id, record_id FROM timesheets
  WHERE NOT isnan(hours_worked) AND NOT isnan(hourly_rate) AND NOT isnan(calculated_pay)
    AND abs(calculated_pay - (hours_worked * hourly_rate)) > 0.02
  UNION ALL SELECT 6, NULL, NULL, row_id, record_id FROM timesheets WHERE approved_date < submitted_date
  UNION ALL SELECT 7, NULL, NULL, row_id, record_id FROM timesheets
  WHERE campus IS NOT NULL AND campus NOT IN (SELECT campus FROM valid_campuses WHERE campus IS NOT NULL)
  UNION ALL SELECT 8, NULL, NULL, row_id, record_id FROM timesheets
  WHERE pay_status NOT IN ('Approved', 'Pending', 'Rejected', 'Processing')
)
SELECT check_no,
       row_number() OVER (PARTITION BY check_no ORDER BY gravity DESC NULLS LAST, k DESC NULLS LAST, row_id) AS position,
       row_id, record_id
FROM f
