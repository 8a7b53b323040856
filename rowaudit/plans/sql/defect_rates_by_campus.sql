-- failing-row rates per raw campus and check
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
), fg AS (SELECT campus AS g, * FROM f), x AS (SELECT g, c.check_name, count(*)::BIGINT AS rows,
         (count(*) FILTER (WHERE CASE c.no WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4
                                  WHEN 5 THEN f5 WHEN 6 THEN f6 WHEN 7 THEN f7 ELSE f8 END))::BIGINT AS failing_rows
  FROM fg CROSS JOIN (VALUES (1, 'duplicate_record_id'), (2, 'missing_required_field'),
      (3, 'hours_worked_out_of_range'), (4, 'hourly_rate_below_minimum_wage'), (5, 'pay_reconciliation_mismatch'),
      (6, 'approved_before_submitted'), (7, 'invalid_campus_code'), (8, 'invalid_pay_status')) c(no, check_name)
  GROUP BY g, c.check_name)
SELECT g AS campus, check_name, rows, failing_rows, failing_rows::DOUBLE / rows * 100 AS failing_percent FROM x
