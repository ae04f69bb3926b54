-- Cheapest direct against cheapest one-stop ticket per route and currency.
WITH base AS (
  SELECT o.request_key, i.itin AS itin, t.tp AS tp, al.Airline_name AS compagnie,
         o.lastTicketingDate, o.price.currency AS devise, o.price.grandTotal AS prix
  FROM offers o, unnest(o.itineraries) AS i(itin), unnest(o.travelerPricings) AS t(tp),
       unnest(o.validatingAirlineCodes) AS c(code)
  JOIN airlines al ON al.IATA = c.code
), direct AS (
  SELECT b.itin.segments[1].departure.iataCode AS dep, b.itin.segments[1].arrival.iataCode AS arr, b.devise, b.prix
  FROM base b, unnest(b.tp.fareDetailsBySegment) AS f(fd)
  WHERE len(b.itin.segments) = 1
), d AS (
  SELECT dep, arr, devise, prix FROM direct
  JOIN airports a1 ON a1.IATA = dep JOIN airports a2 ON a2.IATA = arr
), one_stop AS (
  SELECT DISTINCT request_key, tp.fareDetailsBySegment[1].cabin AS cabin0,
         itin.segments[1].departure AS dep0, itin.segments[1].arrival AS arr0,
         itin.segments[2].departure AS dep1, itin.segments[2].arrival AS arr1,
         lastTicketingDate, devise, prix, compagnie
  FROM base WHERE len(itin.segments) = 2
), s AS (
  SELECT s.dep0.iataCode AS dep, s.arr1.iataCode AS arr, s.devise, s.prix FROM one_stop s
  JOIN airports a1 ON a1.IATA = s.dep0.iataCode JOIN airports a2 ON a2.IATA = s.arr0.iataCode
  JOIN airports a3 ON a3.IATA = s.arr1.iataCode
), priced AS (
  SELECT 'd' AS kind, dep, arr, devise, TRY_CAST(prix AS DECIMAL(12,2)) AS p FROM d
  WHERE regexp_full_match(prix, '[0-9]+(\.[0-9]{0,2})?')
  UNION ALL
  SELECT 's', dep, arr, devise, TRY_CAST(prix AS DECIMAL(12,2)) FROM s
  WHERE regexp_full_match(prix, '[0-9]+(\.[0-9]{0,2})?')
), g AS (
  SELECT dep AS aeroportDepart, arr AS aeroportArrivee, devise,
         min(p) FILTER (WHERE kind = 'd') AS min_direct, min(p) FILTER (WHERE kind = 's') AS min_one_stop
  FROM priced WHERE p IS NOT NULL GROUP BY ALL
)
SELECT aeroportDepart, aeroportArrivee, devise, min_direct, min_one_stop,
       CAST(min_direct - min_one_stop AS DECIMAL(12,2)) AS saving
FROM g
