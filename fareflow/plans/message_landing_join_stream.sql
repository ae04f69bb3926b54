-- Job messages paired with landings of their file at most an hour before sending.
WITH r AS (
  SELECT DISTINCT message_id, sent_at, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS jb
  FROM job_messages
), m AS (
  SELECT message_id, sent_at, jb ->> '$.filename' AS filename FROM r
  WHERE json_type(jb) = 'OBJECT' AND json_type(jb, '$.filename') = 'VARCHAR'
), f AS (SELECT DISTINCT file_name, landed_at FROM offer_files)
SELECT m.message_id, f.file_name AS request_key, f.landed_at, m.sent_at,
       (epoch_us(m.sent_at) - epoch_us(f.landed_at)) / 1e6 AS lag_seconds
FROM m JOIN f ON f.file_name = m.filename
WHERE f.landed_at <= m.sent_at AND m.sent_at <= f.landed_at + INTERVAL 1 HOUR
