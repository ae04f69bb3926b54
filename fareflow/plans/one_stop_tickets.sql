-- One-stop tickets: two-segment itineraries, distinct per request over the
-- first cabin, the four endpoint structs and the fare fields, then named.
WITH legs AS (
  SELECT DISTINCT o.request_key,
         t.tp.fareDetailsBySegment[1].cabin AS cabin0,
         i.itin.segments[1].departure AS dep0,
         i.itin.segments[1].arrival AS arr0,
         i.itin.segments[2].departure AS dep1,
         i.itin.segments[2].arrival AS arr1,
         o.lastTicketingDate, o.price.currency AS devise, o.price.grandTotal AS prix,
         al.Airline_name AS compagnie
  FROM offers o,
       unnest(o.itineraries) AS i(itin),
       unnest(o.travelerPricings) AS t(tp),
       unnest(o.validatingAirlineCodes) AS c(code)
  JOIN airlines al ON al.IATA = c.code
  WHERE len(i.itin.segments) = 2
)
SELECT l.request_key,
       l.dep0.iataCode AS aeroportDepart, a1.City AS villeDepart, l.dep0."at" AS dateDepart,
       l.arr0.iataCode AS aeroportEscale, a2.City AS villeEscale, l.arr0."at" AS dateEscale,
       l.arr1.iataCode AS aeroportArrivee, a3.City AS villeArrivee, l.arr1."at" AS dateArrivee,
       l.devise, l.prix, l.compagnie, l.lastTicketingDate
FROM legs l
JOIN airports a1 ON a1.IATA = l.dep0.iataCode
JOIN airports a2 ON a2.IATA = l.arr0.iataCode
JOIN airports a3 ON a3.IATA = l.arr1.iataCode
