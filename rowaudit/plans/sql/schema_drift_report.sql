-- how each file's header departs from the standard thirteen-column layout (headers carry no quotes)
WITH h AS (
  SELECT DISTINCT upload_id, line FROM upload_lines WHERE line_no = 0
), p AS (
  SELECT upload_id, string_split(regexp_replace(line, '\r$', ''), ',') AS header, suffix(line, chr(13)) AS crlf,
         ['record_id', 'employee_id', 'employee_name', 'campus', 'department', 'pay_period_end', 'hours_worked', 'hourly_rate', 'calculated_pay', 'pay_status', 'submitted_date', 'approved_date', 'supervisor_id'] AS std FROM h
)
SELECT upload_id,
       list_filter(std, lambda x: NOT list_contains(header, x)) AS missing_columns,
       list_filter(header, lambda x: NOT list_contains(std, x)) AS extra_columns,
       list_filter(header, lambda x: list_contains(std, x)) <> list_filter(std, lambda x: list_contains(header, x)) AS reordered,
       crlf
FROM p
