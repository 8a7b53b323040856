-- latest version of each employee and its version count
SELECT employee_id, employee_name, home_campus, department, supervisor_id, standard_rate, end_date, versions
FROM (SELECT *, count(*) OVER (PARTITION BY employee_id)::BIGINT AS versions,
             row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC) AS rn
      FROM employees WHERE employee_id IS NOT NULL) WHERE rn = 1
