-- Stopover airports ranked by one-stop tickets through them (all offers).
WITH base AS (
  SELECT o.request_key, i.itin AS itin, t.tp AS tp, al.Airline_name AS compagnie,
         o.lastTicketingDate, o.price.currency AS devise, o.price.grandTotal AS prix
  FROM offers o, unnest(o.itineraries) AS i(itin), unnest(o.travelerPricings) AS t(tp),
       unnest(o.validatingAirlineCodes) AS c(code)
  JOIN airlines al ON al.IATA = c.code
), one_stop AS (
  SELECT DISTINCT request_key, tp.fareDetailsBySegment[1].cabin AS cabin0,
         itin.segments[1].departure AS dep0, itin.segments[1].arrival AS arr0,
         itin.segments[2].departure AS dep1, itin.segments[2].arrival AS arr1,
         lastTicketingDate, devise, prix, compagnie
  FROM base WHERE len(itin.segments) = 2
), t AS (
  SELECT s.request_key, s.arr0.iataCode AS aeroportEscale, a2.City AS villeEscale
  FROM one_stop s JOIN airports a1 ON a1.IATA = s.dep0.iataCode JOIN airports a2 ON a2.IATA = s.arr0.iataCode
       JOIN airports a3 ON a3.IATA = s.arr1.iataCode
), g AS (
  SELECT aeroportEscale, min(villeEscale) AS villeEscale, count(*) AS tickets, count(DISTINCT request_key) AS requests
  FROM t GROUP BY aeroportEscale
)
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, aeroportEscale) AS INTEGER) AS rank, * FROM g
