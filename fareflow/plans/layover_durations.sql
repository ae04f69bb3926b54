-- Minutes between landing and the next take-off at each connection, when
-- both happen at the same airport.
WITH i AS (
  SELECT request_key, id AS offer_id, generate_subscripts(itineraries, 1) AS ii, unnest(itineraries) AS it FROM offers
), c AS (
  SELECT request_key, offer_id, ii, it.segments AS segs, generate_series(1, len(it.segments) - 1) AS js FROM i
  WHERE len(it.segments) >= 2
), p AS (
  SELECT request_key, offer_id, ii, unnest(js) AS j, segs FROM c
)
SELECT request_key, offer_id, CAST(ii - 1 AS INTEGER) AS itinerary_index, CAST(j - 1 AS INTEGER) AS connection_index,
       segs[j].arrival.iataCode AS airport,
       CASE WHEN segs[j].arrival.iataCode = segs[j + 1].departure.iataCode THEN
         CAST(floor(date_diff('second', TRY_STRPTIME(segs[j].arrival."at", '%Y-%m-%dT%H:%M:%S'),
                                      TRY_STRPTIME(segs[j + 1].departure."at", '%Y-%m-%dT%H:%M:%S')) / 60.0) AS BIGINT)
       END AS layover_minutes
FROM p
