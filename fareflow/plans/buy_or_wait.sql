-- Chance that no lower fare shows up, by time before departure and days waited.
WITH q AS (
  SELECT request_key, price.currency AS currency, landed_at, min(TRY_CAST(price.grandTotal AS DECIMAL(12,2))) AS price
  FROM offers WHERE regexp_full_match(price.grandTotal, '[0-9]+(\.[0-9]{0,2})?') AND price.currency IS NOT NULL
    AND TRY_CAST(price.grandTotal AS DECIMAL(12,2)) IS NOT NULL
  GROUP BY ALL
), p AS (
  SELECT a.request_key, a.landed_at, min(b.landed_at) FILTER (b.price < a.price) AS dropped_at, max(b.landed_at) AS last_at
  FROM q a JOIN q b ON a.request_key = b.request_key AND a.currency = b.currency AND b.landed_at > a.landed_at
  GROUP BY a.request_key, a.currency, a.landed_at
), t AS (
  SELECT TRY_CAST(substr(request_key, 7, 10) AS DATE) - CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS ahead,
         CAST(floor((epoch_us(COALESCE(dropped_at, last_at)) - epoch_us(landed_at)) / 86400000000) AS INT) AS day,
         dropped_at IS NOT NULL AS dropped
  FROM p
), b AS (
  SELECT CASE WHEN ahead < 0 THEN 'past' WHEN ahead < 7 THEN '0-6' WHEN ahead < 14 THEN '7-13' WHEN ahead < 30 THEN '14-29'
              WHEN ahead < 60 THEN '30-59' WHEN ahead < 120 THEN '60-119' ELSE '120+' END AS band, day, dropped
  FROM t WHERE ahead IS NOT NULL
), r AS (
  SELECT d.band, d.day, (SELECT count(*) FROM b WHERE b.band = d.band AND b.day >= d.day) AS at_risk, d.drops
  FROM (SELECT band, day, count(*) AS drops FROM b WHERE dropped GROUP BY ALL) d
)
SELECT band, day, at_risk, drops, product(1 - drops / at_risk) OVER (PARTITION BY band ORDER BY day) AS no_drop FROM r
