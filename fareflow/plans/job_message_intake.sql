-- One decoded row per job message id with its first reject reason.
WITH r AS (
  SELECT DISTINCT message_id, sent_at, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS jb
  FROM job_messages
), t AS (
  SELECT message_id, sent_at, json_type(jb) = 'OBJECT' AS obj,
         CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.filename') = 'VARCHAR' THEN jb ->> '$.filename' END AS filename,
         CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.escale') = 'VARCHAR' THEN jb ->> '$.escale' END AS escale
  FROM r
)
SELECT message_id, sent_at, filename, escale,
       CASE WHEN NOT obj THEN 'malformed_json'
            WHEN filename IS NULL OR filename = '' THEN 'missing_filename'
            WHEN escale IS NULL OR escale NOT IN ('true', 'false') THEN 'bad_escale'
            WHEN escale IS DISTINCT FROM nullif(regexp_extract(filename, '(true|false)[0-9]+$', 1), '') THEN 'flag_mismatch'
       END AS reject_reason
FROM t
