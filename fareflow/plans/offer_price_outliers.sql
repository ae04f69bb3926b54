-- Priced offers above three times the lower median of their route and currency.
WITH r AS (
  SELECT request_key, landed_at, id AS offer_id,
         itineraries[1].segments[1].departure.iataCode AS origin,
         itineraries[1].segments[len(itineraries[1].segments)].arrival.iataCode AS destination,
         price.currency AS currency,
         CASE WHEN regexp_full_match(price.grandTotal, '[0-9]+(\.[0-9]{0,2})?')
              THEN TRY_CAST(price.grandTotal AS DECIMAL(12,2)) END AS price
  FROM offers
  WHERE coalesce(len(itineraries[1].segments), 0) > 0
), p AS (
  SELECT *, row_number() OVER (PARTITION BY origin, destination, currency ORDER BY price) AS pos,
         count(*) OVER (PARTITION BY origin, destination, currency) AS n
  FROM r WHERE price IS NOT NULL
), med AS (
  SELECT origin, destination, currency, price AS route_median FROM p WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT p.request_key, p.landed_at, p.offer_id, p.origin, p.destination, p.currency, p.price, med.route_median
FROM p JOIN med ON p.origin IS NOT DISTINCT FROM med.origin AND p.destination IS NOT DISTINCT FROM med.destination
               AND p.currency IS NOT DISTINCT FROM med.currency
WHERE p.price > 3 * med.route_median
