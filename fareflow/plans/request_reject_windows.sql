-- Distinct requests per ten-minute window of arrival and intake outcome.
WITH r AS (
  SELECT DISTINCT request_id, received_ns,
         CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS jb
  FROM search_requests
), d AS (
  SELECT request_id, received_ns, json_type(jb) = 'OBJECT' AS obj,
         json_type(jb, '$.escale') AS et, jb ->> '$.escale' AS ev,
         json_type(jb, '$.nbPassengers') AS nt, json_extract(jb, '$.nbPassengers') AS nv
  FROM r
), v AS (
  SELECT *,
    CASE WHEN NOT obj THEN 'malformed_json'
         WHEN NOT (nt IS NULL OR nt = 'NULL' OR (nt IN ('UBIGINT', 'BIGINT') AND TRY_CAST(nv AS HUGEINT) BETWEEN 1 AND 6)) THEN 'bad_passengers'
         WHEN NOT (et IS NULL OR et = 'NULL' OR (et = 'VARCHAR' AND ev IN ('true', 'false'))) THEN 'bad_escale'
    END AS reject_reason
  FROM d
)
SELECT make_timestamp(CAST((received_ns // 600000000000) * 600000000 AS BIGINT)) AS window_start,
       coalesce(reject_reason, 'ok') AS outcome, count(DISTINCT request_id) AS requests
FROM v GROUP BY ALL
