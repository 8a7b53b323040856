-- approval latency in days per raw campus, over rows with two valid ISO dates
WITH d AS (
  SELECT campus, date_diff('day', CAST(try_strptime(submitted_date, '%Y-%m-%d') AS DATE),
                                  CAST(try_strptime(approved_date, '%Y-%m-%d') AS DATE)) AS days
  FROM timesheets
  WHERE regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT campus, count(*)::BIGINT AS rows, min(days)::BIGINT AS min_days, max(days)::BIGINT AS max_days,
       avg(days) AS avg_days, (count(*) FILTER (WHERE days < 0))::BIGINT AS negative_rows,
       (count(*) FILTER (WHERE days = 0))::BIGINT AS same_day_rows
FROM d WHERE days IS NOT NULL GROUP BY campus
