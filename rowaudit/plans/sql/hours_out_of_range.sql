-- present hours outside (0, 40], labelled by side
SELECT row_id, record_id, employee_id, hours_worked,
       CASE WHEN hours_worked <= 0 THEN 'negative_or_zero' ELSE 'exceeds_realistic_cap' END AS issue_type
FROM timesheets
WHERE hours_worked IS NOT NULL AND NOT isnan(hours_worked) AND (hours_worked <= 0 OR hours_worked > 40)
