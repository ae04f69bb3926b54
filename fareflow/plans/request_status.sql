-- Completed, failed or pending per file name asked for by a job message.
WITH jm AS (
  SELECT message_id, sent_at, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS jb
  FROM job_messages
), m AS (
  SELECT message_id, sent_at,
         CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.filename') = 'VARCHAR'
              THEN jb ->> '$.filename' END AS request_key
  FROM jm
), fc AS (
  SELECT file_name, CASE WHEN coalesce(json_valid(content), false) THEN content ELSE 'null' END AS jc
  FROM offer_files
), asked AS (
  SELECT request_key, count(DISTINCT message_id) AS messages, min(sent_at) AS first_sent_at
  FROM m WHERE request_key IS NOT NULL AND request_key <> '' GROUP BY request_key
), f AS (
  SELECT file_name,
         bool_or(json_type(jc) = 'ARRAY'
                 AND len(list_filter(CAST(json_extract(CASE WHEN json_type(jc) = 'ARRAY' THEN jc ELSE '[]' END, '$[*]') AS JSON[]),
                                     lambda e: json_type(e) <> 'OBJECT')) = 0) AS valid
  FROM fc GROUP BY file_name
)
SELECT a.request_key,
       CASE WHEN a.request_key IN (SELECT request_key FROM offers) OR coalesce(f.valid, false) THEN 'completed'
            WHEN f.file_name IS NOT NULL THEN 'failed' ELSE 'pending' END AS status,
       a.messages, a.first_sent_at
FROM asked a LEFT JOIN f ON f.file_name = a.request_key
