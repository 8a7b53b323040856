-- eight checks with their failing rows; duplicates count keys (NULL is one key)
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
SELECT 'duplicate_record_id' AS check_name,
       (SELECT count(*) FROM (SELECT record_id FROM timesheets GROUP BY record_id HAVING count(*) > 1))::BIGINT AS failing_rows
UNION ALL SELECT 'missing_required_field', count(*) FILTER (WHERE f2)::BIGINT FROM f
UNION ALL SELECT 'hours_worked_out_of_range', count(*) FILTER (WHERE f3)::BIGINT FROM f
UNION ALL SELECT 'hourly_rate_below_minimum_wage', count(*) FILTER (WHERE f4)::BIGINT FROM f
UNION ALL SELECT 'pay_reconciliation_mismatch', count(*) FILTER (WHERE f5)::BIGINT FROM f
UNION ALL SELECT 'approved_before_submitted', count(*) FILTER (WHERE f6)::BIGINT FROM f
UNION ALL SELECT 'invalid_campus_code', count(*) FILTER (WHERE f7)::BIGINT FROM f
UNION ALL SELECT 'invalid_pay_status', count(*) FILTER (WHERE f8)::BIGINT FROM f
