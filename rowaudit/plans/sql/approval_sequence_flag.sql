-- every row: both dates valid ISO days and approval on or after submission
SELECT row_id, record_id,
       coalesce(CASE WHEN regexp_full_match(approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND regexp_full_match(submitted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(approved_date, '%Y-%m-%d') >= try_strptime(submitted_date, '%Y-%m-%d') END,
                false) AS approval_sequence_valid
FROM timesheets
