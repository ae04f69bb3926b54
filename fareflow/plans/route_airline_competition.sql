-- Competing validating carriers and the cheapest one per route and currency.
WITH r AS (
  SELECT itineraries[1].segments[1].departure.iataCode AS origin,
         itineraries[1].segments[len(itineraries[1].segments)].arrival.iataCode AS destination,
         price.currency AS currency,
         validatingAirlineCodes[1] AS carrier,
         CASE WHEN regexp_full_match(price.grandTotal, '[0-9]+(\.[0-9]{0,2})?')
              THEN TRY_CAST(price.grandTotal AS DECIMAL(12,2)) END AS price
  FROM offers
  WHERE coalesce(len(itineraries[1].segments), 0) > 0
), p AS (SELECT * FROM r WHERE price IS NOT NULL AND carrier IS NOT NULL),
m AS (SELECT origin, destination, currency, min(price) AS min_price FROM p GROUP BY ALL)
SELECT p.origin, p.destination, p.currency, count(DISTINCT p.carrier) AS carriers, count(*) AS offers,
       min(p.price) AS min_price,
       min(CASE WHEN p.price = m.min_price THEN p.carrier END) AS cheapest_carrier
FROM p JOIN m ON p.origin IS NOT DISTINCT FROM m.origin AND p.destination IS NOT DISTINCT FROM m.destination
             AND p.currency IS NOT DISTINCT FROM m.currency
GROUP BY p.origin, p.destination, p.currency
