-- one row per non-NULL record_id: the latest loaded copy (then larger row_id) and the copy count
SELECT record_id, row_id, copies FROM (
  SELECT record_id, row_id, count(*) OVER (PARTITION BY record_id)::BIGINT AS copies,
         row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, row_id DESC) AS rn
  FROM timesheets WHERE record_id IS NOT NULL) WHERE rn = 1
