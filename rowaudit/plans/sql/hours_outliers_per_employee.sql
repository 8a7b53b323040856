-- rows far from their employee's median hours by the modified z-score
WITH t AS (
  SELECT row_id, employee_id, hours_worked AS x FROM timesheets
  WHERE employee_id IS NOT NULL AND hours_worked IS NOT NULL AND NOT isnan(hours_worked)
), m AS (SELECT employee_id, median(x) AS med, count(*) AS n FROM t GROUP BY employee_id HAVING count(*) >= 5),
d AS (SELECT t.*, m.med FROM t JOIN m USING (employee_id)),
mad AS (SELECT employee_id, median(abs(x - med)) AS mad FROM d GROUP BY employee_id),
s AS (SELECT d.row_id, d.employee_id, d.x, d.med, 0.6745 * (d.x - d.med) / mad.mad AS score
      FROM d JOIN mad USING (employee_id) WHERE mad.mad > 0)
SELECT row_id, employee_id, x AS hours_worked, med AS median_hours, score FROM s WHERE abs(score) > 3.5
