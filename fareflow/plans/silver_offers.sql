-- Silver rows: offer x itinerary x traveller x validating code x airline name.
SELECT o.request_key,
       list_transform(t.tp.fareDetailsBySegment, lambda f: f.cabin) AS cabin,
       list_transform(i.itin.segments, lambda s: s.departure) AS departure,
       list_transform(i.itin.segments, lambda s: s.arrival) AS arrival,
       o.lastTicketingDate,
       o.price.currency AS currency,
       o.price.grandTotal AS grandTotal,
       al.Airline_name AS company
FROM offers o,
     unnest(o.itineraries) AS i(itin),
     unnest(o.travelerPricings) AS t(tp),
     unnest(o.validatingAirlineCodes) AS c(code)
JOIN airlines al ON al.IATA = c.code
