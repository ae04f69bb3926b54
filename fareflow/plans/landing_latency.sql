-- Time from each request's arrival (nanoseconds ending its key) to its first landing.
WITH l AS (
  SELECT request_key, landed_at FROM offers
  UNION SELECT file_name, landed_at FROM offer_files
), k AS (
  SELECT request_key, landed_at FROM l WHERE regexp_matches(request_key, '(true|false)[0-9]+$')
), g AS (
  SELECT request_key, min(landed_at) AS first_landed_at, count(DISTINCT landed_at) AS landings FROM k GROUP BY request_key
), r AS (
  SELECT *, make_timestamp(CAST(TRY_CAST(regexp_extract(request_key, '(true|false)([0-9]+)$', 2) AS HUGEINT) // 1000 AS BIGINT)) AS received_at FROM g
)
SELECT request_key, received_at, first_landed_at, landings,
       (epoch_us(first_landed_at) - epoch_us(received_at)) / 1e6 AS latency_seconds,
       (epoch_us(first_landed_at) - epoch_us(received_at)) / 1e6 > 86400 AS late
FROM r
