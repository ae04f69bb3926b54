-- Connections landing at one airport and leaving from another.
WITH i AS (
  SELECT request_key, id AS offer_id, generate_subscripts(itineraries, 1) AS ii, unnest(itineraries) AS it FROM offers
), c AS (
  SELECT request_key, offer_id, ii, it.segments AS segs, generate_series(1, len(it.segments) - 1) AS js FROM i
  WHERE len(it.segments) >= 2
), p AS (
  SELECT request_key, offer_id, ii, unnest(js) AS j, segs FROM c
)
SELECT request_key, offer_id, CAST(ii - 1 AS INTEGER) AS itinerary_index, CAST(j - 1 AS INTEGER) AS connection_index,
       segs[j].arrival.iataCode AS arrival_code, segs[j + 1].departure.iataCode AS departure_code
FROM p
WHERE segs[j].arrival.iataCode IS NOT NULL AND segs[j + 1].departure.iataCode IS NOT NULL
  AND segs[j].arrival.iataCode <> segs[j + 1].departure.iataCode
