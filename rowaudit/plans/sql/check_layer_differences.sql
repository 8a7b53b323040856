-- rows found by a check, by its paired expectations, or by both
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY record_id) AS copies,
    coalesce(NOT isnan(hours_worked) AND NOT isnan(hourly_rate) AND NOT isnan(calculated_pay), false) AS whole,
    abs(calculated_pay - (hours_worked * hourly_rate)) AS off,
    coalesce(CASE WHEN regexp_full_match(approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(approved_date, '%Y-%m-%d') >= try_strptime(submitted_date, '%Y-%m-%d') END, false) AS dates_ok,
    (campus IS NOT NULL AND campus NOT IN (SELECT campus FROM valid_campuses WHERE campus IS NOT NULL)) AS unknown_campus
  FROM timesheets
), e AS (
  SELECT kind, column_name, any_value(min_value) AS low, any_value(max_value) AS high, any_value(value_set) AS allowed
  FROM expectation_suite WHERE suite_name = 'timesheet_core' GROUP BY ALL
), f AS (
  SELECT unnest([
    {'n': 'duplicate_record_id', 'c': copies > 1, 'e': record_id IS NOT NULL AND copies > 1},
    {'n': 'missing_required_field', 'c': hourly_rate IS NULL OR isnan(hourly_rate) OR campus IS NULL OR rtrim(campus, ' ') = '',
     'e': hourly_rate IS NULL OR isnan(hourly_rate) OR campus IS NULL},
    {'n': 'hours_worked_out_of_range', 'c': NOT isnan(hours_worked) AND (hours_worked <= 0 OR hours_worked > 40),
     'e': NOT isnan(hours_worked) AND (hours_worked <= 0 OR hours_worked > 40)},
    {'n': 'hourly_rate_below_minimum_wage', 'c': hourly_rate < 7.25, 'e': hourly_rate < 7.25},
    {'n': 'pay_reconciliation_mismatch', 'c': whole AND off > 0.02, 'e': NOT (whole AND coalesce(off <= 0.02, false))},
    {'n': 'approved_before_submitted', 'c': approved_date < submitted_date, 'e': NOT dates_ok},
    {'n': 'invalid_campus_code', 'c': unknown_campus,
     'e': campus IS NOT NULL AND NOT list_contains((SELECT allowed FROM e WHERE kind = 'in_set' AND column_name = 'campus'), campus)},
    {'n': 'invalid_pay_status', 'c': pay_status NOT IN ('Approved', 'Pending', 'Rejected', 'Processing'),
     'e': pay_status NOT IN ('Approved', 'Pending', 'Rejected', 'Processing')}]) AS x
  FROM r
)
SELECT x.n AS check_name,
       count(*) FILTER (coalesce(x.c, false) AND coalesce(x.e, false)) AS both_layers,
       count(*) FILTER (coalesce(x.c, false) AND NOT coalesce(x.e, false)) AS check_only,
       count(*) FILTER (coalesce(x.e, false) AND NOT coalesce(x.c, false)) AS expectation_only
FROM f GROUP BY x.n
