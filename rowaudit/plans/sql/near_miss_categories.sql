-- invalid values equal to exactly one allowed value after trimming white space and lower-casing
WITH allowed AS (
  SELECT 'campus' AS column_name, campus AS canonical FROM (SELECT DISTINCT campus FROM valid_campuses WHERE campus IS NOT NULL)
  UNION ALL SELECT 'pay_status', s FROM (VALUES ('Approved'), ('Pending'), ('Rejected'), ('Processing')) v(s)
), canon AS (
  SELECT column_name, lower(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) AS k, any_value(canonical) AS canonical
  FROM allowed GROUP BY 1, 2 HAVING count(*) = 1
), vals AS (
  SELECT 'campus' AS column_name, campus AS value, count(*)::BIGINT AS rows FROM timesheets WHERE campus IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'pay_status', pay_status, count(*)::BIGINT FROM timesheets WHERE pay_status IS NOT NULL GROUP BY 2
)
SELECT v.column_name, v.value, c.canonical, v.rows FROM vals v
JOIN canon c ON c.column_name = v.column_name AND c.k = lower(regexp_replace(v.value, '^\s+|\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.column_name = v.column_name AND a.canonical = v.value)
