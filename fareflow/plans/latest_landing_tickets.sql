-- Tickets of each request key's most recent landing (flag from the key).
WITH latest AS (SELECT request_key, max(landed_at) AS landed_at FROM offers GROUP BY request_key),
o AS (
  SELECT offers.*, nullif(regexp_extract(offers.request_key, '(true|false)[0-9]+$', 1), '') AS escale
  FROM offers JOIN latest USING (request_key, landed_at)
), base AS (
  SELECT o.request_key, o.landed_at, o.escale, i.itin AS itin, t.tp AS tp, al.Airline_name AS compagnie,
         o.lastTicketingDate, o.price.currency AS devise, o.price.grandTotal AS prix
  FROM o, unnest(o.itineraries) AS i(itin), unnest(o.travelerPricings) AS t(tp),
       unnest(o.validatingAirlineCodes) AS c(code)
  JOIN airlines al ON al.IATA = c.code
), direct AS (
  SELECT b.request_key, b.landed_at, b.escale, b.itin.segments[1].departure AS dep, b.itin.segments[1].arrival AS arr,
         b.devise, b.prix, b.compagnie, b.lastTicketingDate
  FROM base b, unnest(b.tp.fareDetailsBySegment) AS f(fd)
  WHERE b.escale = 'false' AND len(b.itin.segments) = 1
), one_stop AS (
  SELECT DISTINCT request_key, landed_at, escale, tp.fareDetailsBySegment[1].cabin AS cabin0,
         itin.segments[1].departure AS dep0, itin.segments[1].arrival AS arr0,
         itin.segments[2].departure AS dep1, itin.segments[2].arrival AS arr1,
         lastTicketingDate, devise, prix, compagnie
  FROM base WHERE escale = 'true' AND len(itin.segments) = 2
)
SELECT d.request_key, d.landed_at, d.escale, d.dep.iataCode AS aeroportDepart, a1.City AS villeDepart, d.dep."at" AS dateDepart,
       NULL::VARCHAR AS aeroportEscale, NULL::VARCHAR AS villeEscale, NULL::VARCHAR AS dateEscale,
       d.arr.iataCode AS aeroportArrivee, a2.City AS villeArrivee, d.arr."at" AS dateArrivee,
       d.devise, d.prix, d.compagnie, d.lastTicketingDate
FROM direct d JOIN airports a1 ON a1.IATA = d.dep.iataCode JOIN airports a2 ON a2.IATA = d.arr.iataCode
UNION ALL
SELECT s.request_key, s.landed_at, s.escale, s.dep0.iataCode, a1.City, s.dep0."at",
       s.arr0.iataCode, a2.City, s.arr0."at",
       s.arr1.iataCode, a3.City, s.arr1."at",
       s.devise, s.prix, s.compagnie, s.lastTicketingDate
FROM one_stop s JOIN airports a1 ON a1.IATA = s.dep0.iataCode JOIN airports a2 ON a2.IATA = s.arr0.iataCode
     JOIN airports a3 ON a3.IATA = s.arr1.iataCode
