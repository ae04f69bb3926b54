-- Airports reachable within three flown segments, with the fewest segments.
WITH RECURSIVE e AS (
  SELECT DISTINCT s.departure.iataCode AS src, s.arrival.iataCode AS dst
  FROM (SELECT unnest(flatten(list_transform(list_filter(itineraries, lambda i: i.segments IS NOT NULL), lambda i: i.segments))) AS s FROM offers)
  WHERE s.departure.iataCode IS NOT NULL AND s.arrival.iataCode IS NOT NULL
), walk(source, target, hops) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.source, e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.target WHERE w.hops < 3
)
SELECT source, target, CAST(min(hops) AS INTEGER) AS min_segments FROM walk WHERE source <> target GROUP BY ALL
