-- Job messages with no landing of their file within an hour of sending.
WITH r AS (
  SELECT DISTINCT message_id, sent_at, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS jb
  FROM job_messages
), m AS (
  SELECT message_id, sent_at, jb ->> '$.filename' AS filename FROM r
  WHERE json_type(jb) = 'OBJECT' AND json_type(jb, '$.filename') = 'VARCHAR'
), l AS (
  SELECT request_key, landed_at FROM offers UNION ALL SELECT file_name, landed_at FROM offer_files
)
SELECT message_id, filename AS request_key, sent_at FROM m
WHERE NOT EXISTS (
  SELECT 1 FROM l WHERE l.request_key = m.filename
    AND l.landed_at BETWEEN m.sent_at - INTERVAL 1 HOUR AND m.sent_at + INTERVAL 1 HOUR
)
