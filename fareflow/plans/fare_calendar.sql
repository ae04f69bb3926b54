-- Cheapest priced fare per route, departure day and currency.
WITH r AS (
  SELECT itineraries[1].segments[1].departure.iataCode AS origin,
         itineraries[1].segments[len(itineraries[1].segments)].arrival.iataCode AS destination,
         TRY_STRPTIME(substr(itineraries[1].segments[1].departure."at", 1, 10), '%Y-%m-%d')::DATE AS departure_date,
         price.currency AS currency,
         CASE WHEN regexp_full_match(price.grandTotal, '[0-9]+(\.[0-9]{0,2})?')
              THEN TRY_CAST(price.grandTotal AS DECIMAL(12,2)) END AS price
  FROM offers
  WHERE coalesce(len(itineraries[1].segments), 0) > 0
)
SELECT origin, destination, departure_date, currency, min(price) AS min_price, count(*) AS offers
FROM r WHERE price IS NOT NULL GROUP BY ALL
