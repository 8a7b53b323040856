-- record ids of one employee and pay period in load order, each with the one it replaces
WITH firsts AS (
  SELECT employee_id, pay_period_end, record_id, min(row_id) AS first_row_id
  FROM timesheets
  WHERE employee_id IS NOT NULL AND pay_period_end IS NOT NULL AND record_id IS NOT NULL
  GROUP BY ALL
)
SELECT employee_id, pay_period_end, record_id,
       row_number() OVER chain AS position,
       lag(record_id) OVER chain AS replaces,
       first_row_id
FROM firsts
WINDOW chain AS (PARTITION BY employee_id, pay_period_end ORDER BY first_row_id)
QUALIFY count(*) OVER (PARTITION BY employee_id, pay_period_end) > 1
