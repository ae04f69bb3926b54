-- Lowest ticket price per request key and how many tickets share it.
WITH o AS (
  SELECT *, nullif(regexp_extract(request_key, '(true|false)[0-9]+$', 1), '') AS escale FROM offers
), base AS (
  SELECT o.request_key, o.escale, i.itin AS itin, t.tp AS tp, al.Airline_name AS compagnie,
         o.lastTicketingDate, o.price.currency AS devise, o.price.grandTotal AS prix
  FROM o, unnest(o.itineraries) AS i(itin), unnest(o.travelerPricings) AS t(tp),
       unnest(o.validatingAirlineCodes) AS c(code)
  JOIN airlines al ON al.IATA = c.code
), direct AS (
  SELECT b.request_key, b.itin.segments[1].departure AS dep, b.itin.segments[1].arrival AS arr, b.devise, b.prix
  FROM base b, unnest(b.tp.fareDetailsBySegment) AS f(fd)
  WHERE b.escale = 'false' AND len(b.itin.segments) = 1
), one_stop AS (
  SELECT DISTINCT request_key, tp.fareDetailsBySegment[1].cabin AS cabin0,
         itin.segments[1].departure AS dep0, itin.segments[1].arrival AS arr0,
         itin.segments[2].departure AS dep1, itin.segments[2].arrival AS arr1,
         lastTicketingDate, devise, prix, compagnie
  FROM base WHERE escale = 'true' AND len(itin.segments) = 2
), t AS (
  SELECT d.request_key, d.devise, d.prix FROM direct d
  JOIN airports a1 ON a1.IATA = d.dep.iataCode JOIN airports a2 ON a2.IATA = d.arr.iataCode
  UNION ALL
  SELECT s.request_key, s.devise, s.prix FROM one_stop s
  JOIN airports a1 ON a1.IATA = s.dep0.iataCode JOIN airports a2 ON a2.IATA = s.arr0.iataCode
  JOIN airports a3 ON a3.IATA = s.arr1.iataCode
), p AS (
  SELECT request_key, devise,
         CASE WHEN regexp_full_match(prix, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(prix AS DECIMAL(12,2)) END AS p
  FROM t
), m AS (SELECT request_key, count(*) AS n_tickets, min(p) AS min_prix FROM p GROUP BY request_key)
SELECT m.request_key, m.n_tickets, m.min_prix,
       count(p.request_key) AS n_cheapest,
       CASE WHEN count(DISTINCT p.devise) = 1 AND count(p.devise) = count(p.request_key) THEN min(p.devise) END AS devise_of_min
FROM m LEFT JOIN p ON p.request_key = m.request_key AND p.p = m.min_prix
GROUP BY m.request_key, m.n_tickets, m.min_prix
