-- hours over the kept copies of one employee and period above 40 (total rounded to 6 places)
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, row_id DESC) AS rn
    FROM timesheets WHERE record_id IS NOT NULL) WHERE rn = 1
), g AS (
  SELECT employee_id, pay_period_end, count(*)::BIGINT AS sheets,
         sum(CASE WHEN isnan(hours_worked) THEN NULL ELSE hours_worked END) AS total
  FROM kept WHERE employee_id IS NOT NULL AND pay_period_end IS NOT NULL
  GROUP BY employee_id, pay_period_end
)
SELECT employee_id, pay_period_end, sheets,
       CAST(round(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) AS total_hours
FROM g WHERE CAST(round(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 20)), 6) AS DOUBLE) > 40
