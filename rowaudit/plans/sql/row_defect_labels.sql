-- every row with the checks it fails, in rollup order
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
)
SELECT row_id, record_id,
  list_filter([CASE WHEN f1 THEN 'duplicate_record_id' END, CASE WHEN f2 THEN 'missing_required_field' END,
               CASE WHEN f3 THEN 'hours_worked_out_of_range' END, CASE WHEN f4 THEN 'hourly_rate_below_minimum_wage' END,
               CASE WHEN f5 THEN 'pay_reconciliation_mismatch' END, CASE WHEN f6 THEN 'approved_before_submitted' END,
               CASE WHEN f7 THEN 'invalid_campus_code' END, CASE WHEN f8 THEN 'invalid_pay_status' END], lambda x: x IS NOT NULL) AS failed_checks,
  CAST(f1::INT + f2::INT + f3::INT + f4::INT + f5::INT + f6::INT + f7::INT + f8::INT AS INTEGER) AS defect_count
FROM f
