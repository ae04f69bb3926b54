-- Share of offers validated by each airline code; whether the dimension names it.
WITH coded AS (
  SELECT list_distinct(list_filter(validatingAirlineCodes, lambda c: c IS NOT NULL)) AS codes FROM offers
), rows_with_code AS (SELECT * FROM coded WHERE len(codes) > 0),
per_code AS (
  SELECT c AS code, count(*) AS offers FROM (SELECT unnest(codes) AS c FROM rows_with_code) GROUP BY c
), names AS (SELECT IATA, count(DISTINCT Airline_name) AS names FROM airlines GROUP BY IATA)
SELECT p.code, p.offers, p.offers / (SELECT count(*) FROM rows_with_code) AS share,
       n.IATA IS NOT NULL AS named, coalesce(n.names, 0) AS names
FROM per_code p LEFT JOIN names n ON n.IATA = p.code
