-- Share of each cabin among the fare entries offered on a route.
WITH t AS (
  SELECT itineraries[1].segments[1].departure.iataCode AS origin,
         itineraries[1].segments[len(itineraries[1].segments)].arrival.iataCode AS destination,
         unnest(travelerPricings) AS tp
  FROM offers WHERE coalesce(len(itineraries[1].segments), 0) > 0
), e AS (
  SELECT origin, destination, unnest(tp.fareDetailsBySegment) AS fd FROM t
), c AS (
  SELECT origin, destination, fd.cabin AS cabin, count(*) AS entries FROM e GROUP BY ALL
)
SELECT origin, destination, cabin, entries,
       entries / sum(entries) OVER (PARTITION BY origin, destination) AS share
FROM c
