-- days on which a core expectation's verdict differs from the day before
WITH t AS (
  SELECT *, loaded_at::DATE AS load_day,
    coalesce(NOT isnan(hours_worked) AND NOT isnan(hourly_rate) AND NOT isnan(calculated_pay)
             AND abs(calculated_pay - (hours_worked * hourly_rate)) <= 0.02, false) AS pay_ok,
    coalesce(CASE WHEN regexp_full_match(approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(approved_date, '%Y-%m-%d') >= try_strptime(submitted_date, '%Y-%m-%d') END, false) AS dates_ok,
    count(*) OVER (PARTITION BY loaded_at::DATE, record_id) AS copies
  FROM timesheets
), e AS (
  SELECT * FROM expectation_suite WHERE suite_name = 'timesheet_core'
  QUALIFY row_number() OVER (PARTITION BY position) = 1
), v AS (
  SELECT load_day, position, kind, e.mostly, min_value, max_value, coalesce(strict_min, false) AS lo, coalesce(strict_max, false) AS hi, value_set, copies,
    CASE column_name WHEN 'hourly_rate' THEN hourly_rate WHEN 'hours_worked' THEN hours_worked END AS n,
    CASE column_name WHEN 'record_id' THEN record_id WHEN 'campus' THEN campus WHEN 'pay_status' THEN pay_status
      WHEN 'pay_reconciles' THEN pay_ok::VARCHAR WHEN 'approval_sequence_valid' THEN dates_ok::VARCHAR END AS s
  FROM t CROSS JOIN e
), c AS (
  SELECT load_day, position, any_value(mostly) AS mostly,
    count(*) FILTER (kind = 'not_null' OR s IS NOT NULL OR (n IS NOT NULL AND NOT isnan(n))) AS evaluated_count,
    count(*) FILTER (CASE kind WHEN 'not_null' THEN s IS NULL AND (n IS NULL OR isnan(n))
      WHEN 'unique' THEN s IS NOT NULL AND copies > 1
      WHEN 'in_set' THEN s IS NOT NULL AND NOT list_contains(value_set, s)
      ELSE n IS NOT NULL AND NOT isnan(n) AND (coalesce(CASE WHEN lo THEN n <= min_value ELSE n < min_value END, false)
                                               OR coalesce(CASE WHEN hi THEN n >= max_value ELSE n > max_value END, false)) END) AS unexpected_count
  FROM v GROUP BY load_day, position
), s AS (
  SELECT *, evaluated_count = 0 OR (evaluated_count - unexpected_count) / evaluated_count >= mostly AS success FROM c
)
SELECT load_day, position, CASE WHEN success THEN 'recovered' ELSE 'failed' END AS alert, evaluated_count, unexpected_count
FROM (SELECT *, coalesce(lag(success) OVER (PARTITION BY position ORDER BY load_day), true) AS before FROM s)
WHERE success <> before
