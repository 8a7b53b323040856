-- approval text sorting before submission text; day difference when both are ISO dates
SELECT row_id, record_id, employee_id, submitted_date, approved_date,
       CASE WHEN regexp_full_match(approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN date_diff('day', CAST(try_strptime(submitted_date, '%Y-%m-%d') AS DATE),
                                  CAST(try_strptime(approved_date, '%Y-%m-%d') AS DATE))::BIGINT END AS days_variance
FROM timesheets
WHERE approved_date IS NOT NULL AND submitted_date IS NOT NULL AND approved_date < submitted_date
