-- the rollup ranked by failing rows, ties in check order, with display titles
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
), r AS (
  SELECT 1 AS no, 'duplicate_record_id' AS check_name, 'Duplicate record_id' AS title,
         (SELECT count(*) FROM (SELECT record_id FROM timesheets GROUP BY record_id HAVING count(*) > 1)) AS n
  UNION ALL SELECT 2, 'missing_required_field', 'Missing required fields (hourly_rate, campus)', count(*) FILTER (WHERE f2) FROM f
  UNION ALL SELECT 3, 'hours_worked_out_of_range', 'Hours worked outside a valid range', count(*) FILTER (WHERE f3) FROM f
  UNION ALL SELECT 4, 'hourly_rate_below_minimum_wage', 'Hourly rate below minimum wage', count(*) FILTER (WHERE f4) FROM f
  UNION ALL SELECT 5, 'pay_reconciliation_mismatch', 'Pay reconciliation mismatch', count(*) FILTER (WHERE f5) FROM f
  UNION ALL SELECT 6, 'approved_before_submitted', 'Approval sequencing errors (approved before submitted)', count(*) FILTER (WHERE f6) FROM f
  UNION ALL SELECT 7, 'invalid_campus_code', 'Invalid campus code (referential integrity)', count(*) FILTER (WHERE f7) FROM f
  UNION ALL SELECT 8, 'invalid_pay_status', 'Invalid pay_status values', count(*) FILTER (WHERE f8) FROM f
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, no) AS INTEGER) AS rank, check_name, title, n::BIGINT AS failing_rows FROM r
