-- record_ids carried by more than one row; NULL is one key
SELECT record_id, count(*)::BIGINT AS occurrence_count
FROM timesheets GROUP BY record_id HAVING count(*) > 1
