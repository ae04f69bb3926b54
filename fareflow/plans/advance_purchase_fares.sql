-- Fares by days between search (arrival time in the key) and departure.
WITH r AS (
  SELECT price.currency AS currency,
         CASE WHEN regexp_full_match(price.grandTotal, '[0-9]+(\.[0-9]{0,2})?')
              THEN TRY_CAST(price.grandTotal AS DECIMAL(12,2)) END AS price,
         TRY_STRPTIME(substr(itineraries[1].segments[1].departure."at", 1, 10), '%Y-%m-%d')::DATE AS dep_day,
         CAST(make_timestamp(CAST(TRY_CAST(regexp_extract(request_key, '(true|false)([0-9]+)$', 2) AS HUGEINT) // 1000 AS BIGINT)) AS DATE) AS recv_day
  FROM offers
), d AS (
  SELECT currency, price, dep_day - recv_day AS ahead FROM r
  WHERE price IS NOT NULL AND dep_day IS NOT NULL AND recv_day IS NOT NULL
)
SELECT CASE WHEN ahead < 0 THEN 'past' WHEN ahead < 7 THEN '0-6' WHEN ahead < 14 THEN '7-13'
            WHEN ahead < 30 THEN '14-29' WHEN ahead < 60 THEN '30-59' WHEN ahead < 120 THEN '60-119'
            ELSE '120+' END AS band,
       currency, count(*) AS offers, min(price) AS min_price, avg(CAST(price AS DOUBLE)) AS avg_price
FROM d GROUP BY ALL
