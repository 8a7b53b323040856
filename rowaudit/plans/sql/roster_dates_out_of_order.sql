-- roster rows ending before they start
SELECT employee_id, updated_at, hire_date, end_date, date_diff('day', hire_date, end_date)::BIGINT AS days_variance
FROM employees WHERE end_date IS NOT NULL AND end_date < hire_date
