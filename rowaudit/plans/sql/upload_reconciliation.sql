-- declared versus received data lines per upload, and header deliveries
WITH s AS (
  SELECT upload_id,
         count(DISTINCT CASE WHEN line_no >= 1 AND regexp_replace(line, '\r$', '') <> '' THEN line_no END)::BIGINT AS received_rows,
         (count(*) FILTER (WHERE line_no = 0))::BIGINT AS deliveries
  FROM upload_lines GROUP BY upload_id
)
SELECT coalesce(u.upload_id, s.upload_id) AS upload_id, u.declared_rows,
       coalesce(s.received_rows, 0) AS received_rows, coalesce(s.deliveries, 0) AS deliveries,
       CASE WHEN u.upload_id IS NULL THEN 'unlisted'
            WHEN s.upload_id IS NULL THEN 'missing'
            WHEN coalesce(s.received_rows, 0) < u.declared_rows THEN 'short'
            WHEN coalesce(s.received_rows, 0) > u.declared_rows THEN 'over'
            ELSE 'complete' END AS status
FROM uploads u FULL OUTER JOIN s ON u.upload_id = s.upload_id
