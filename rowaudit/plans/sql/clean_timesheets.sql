-- rows failing no check, both rule flags true, campus and status set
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
SELECT row_id, record_id, employee_id, calculated_pay FROM f
WHERE NOT (f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7 OR f8)
  AND coalesce(NOT isnan(hours_worked) AND NOT isnan(hourly_rate) AND NOT isnan(calculated_pay)
               AND abs(calculated_pay - (hours_worked * hourly_rate)) <= 0.02, false)
  AND coalesce(CASE WHEN regexp_full_match(approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(approved_date, '%Y-%m-%d') IS NOT NULL AND regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(submitted_date, '%Y-%m-%d') IS NOT NULL
                    THEN try_strptime(approved_date, '%Y-%m-%d') >= try_strptime(submitted_date, '%Y-%m-%d') END, false)
  AND campus IS NOT NULL AND pay_status IS NOT NULL
