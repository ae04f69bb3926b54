-- Direct tickets: one-segment itineraries, one row per cabin entry of each
-- traveller, named through the airport and airline dimensions.
WITH legs AS (
  SELECT o.request_key,
         i.itin.segments[1].departure AS dep,
         i.itin.segments[1].arrival AS arr,
         o.price.currency AS devise, o.price.grandTotal AS prix,
         al.Airline_name AS compagnie, o.lastTicketingDate
  FROM offers o,
       unnest(o.itineraries) AS i(itin),
       unnest(o.travelerPricings) AS t(tp),
       unnest(t.tp.fareDetailsBySegment) AS f(fd),
       unnest(o.validatingAirlineCodes) AS c(code)
  JOIN airlines al ON al.IATA = c.code
  WHERE len(i.itin.segments) = 1
)
SELECT l.request_key,
       l.dep.iataCode AS aeroportDepart, a1.City AS villeDepart, l.dep."at" AS dateDepart,
       l.arr.iataCode AS aeroportArrivee, a2.City AS villeArrivee, l.arr."at" AS dateArrivee,
       l.devise, l.prix, l.compagnie, l.lastTicketingDate
FROM legs l
JOIN airports a1 ON a1.IATA = l.dep.iataCode
JOIN airports a2 ON a2.IATA = l.arr.iataCode
