-- pay of repeated record_ids beyond the kept copy (NULL and NaN pay count as 0)
WITH t AS (
  SELECT record_id, row_id, loaded_at,
         CASE WHEN calculated_pay IS NULL OR isnan(calculated_pay) THEN 0.0 ELSE calculated_pay END AS pay
  FROM timesheets WHERE record_id IS NOT NULL
), k AS (
  SELECT record_id, count(*)::BIGINT AS copies, sum(pay) AS total_pay,
         arg_max(pay, (loaded_at, row_id)) AS kept_pay
  FROM t GROUP BY record_id HAVING count(*) > 1
)
SELECT record_id, copies, total_pay, kept_pay, total_pay - kept_pay AS double_counted_pay FROM k
