-- Fare statistics per route (first itinerary's endpoints) and currency.
WITH r AS (
  SELECT itineraries[1].segments[1].departure.iataCode AS origin,
         itineraries[1].segments[len(itineraries[1].segments)].arrival.iataCode AS destination,
         price.currency AS currency,
         CASE WHEN regexp_full_match(price.grandTotal, '[0-9]+(\.[0-9]{0,2})?')
              THEN TRY_CAST(price.grandTotal AS DECIMAL(12,2)) END AS price
  FROM offers
  WHERE coalesce(len(itineraries[1].segments), 0) > 0
)
SELECT origin, destination, currency, count(*) AS offers, count(price) AS priced,
       min(price) AS min_price, max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS avg_price
FROM r GROUP BY ALL
