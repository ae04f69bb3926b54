-- Offers leaving from another airport than the requested one (first three
-- characters of the key), and whether both serve the same city.
WITH r AS (
  SELECT request_key, id AS offer_id, substr(request_key, 1, 3) AS requested_code,
         itineraries[1].segments[1].departure.iataCode AS departure_code
  FROM offers
)
SELECT r.request_key, r.offer_id, r.requested_code, r.departure_code,
       coalesce(lower(trim(a.City)) = lower(trim(b.City)), false) AS same_city
FROM r
LEFT JOIN airports a ON a.IATA = r.requested_code
LEFT JOIN airports b ON b.IATA = r.departure_code
WHERE r.departure_code IS NOT NULL AND r.departure_code <> r.requested_code
