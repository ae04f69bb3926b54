-- One typed, validated row per request id.
WITH r AS (
  SELECT DISTINCT request_id, received_ns,
         CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS jb
  FROM search_requests
), d AS (
  SELECT request_id, received_ns, json_type(jb) = 'OBJECT' AS obj,
         json_type(jb, '$.query') AS qt, json_type(jb, '$.date') AS dt,
         json_type(jb, '$.escale') AS et, json_type(jb, '$.nbPassengers') AS nt,
         jb ->> '$.query' AS qv, jb ->> '$.date' AS dv, jb ->> '$.escale' AS ev,
         json_extract(jb, '$.nbPassengers') AS nv
  FROM r
), t AS (
  SELECT request_id, received_ns, obj,
         CASE WHEN obj AND qt = 'VARCHAR' THEN qv END AS query,
         CASE WHEN obj AND dt = 'VARCHAR' THEN dv END AS date,
         CASE WHEN NOT obj THEN NULL WHEN et IS NULL OR et = 'NULL' THEN 'false' WHEN et = 'VARCHAR' THEN ev END AS escale,
         CASE WHEN NOT obj THEN NULL WHEN nt IS NULL OR nt = 'NULL' THEN 1
              WHEN nt IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(TRY_CAST(nv AS HUGEINT) AS INTEGER) END AS nbPassengers
  FROM d
)
SELECT request_id, received_ns, query, date, escale, nbPassengers,
       CASE WHEN NOT obj THEN 'malformed_json'
            WHEN nbPassengers IS NULL OR nbPassengers NOT BETWEEN 1 AND 6 THEN 'bad_passengers'
            WHEN escale IS NULL OR escale NOT IN ('true', 'false') THEN 'bad_escale' END AS reject_reason
FROM t
