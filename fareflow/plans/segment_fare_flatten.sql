-- Each flown segment with each traveller's first fare entry for it.
WITH i AS (
  SELECT request_key, id AS offer_id, travelerPricings AS tps,
         generate_subscripts(itineraries, 1) AS ii, unnest(itineraries) AS it FROM offers
), s AS (
  SELECT request_key, offer_id, tps, ii, unnest(it.segments) AS seg FROM i
), t AS (
  SELECT request_key, offer_id, ii, seg, unnest(tps) AS tp FROM s
), f AS (
  SELECT *, list_filter(tp.fareDetailsBySegment, lambda x: x.segmentId = seg.id)[1] AS fd FROM t
)
SELECT request_key, offer_id, CAST(ii - 1 AS INTEGER) AS itinerary_index, seg.id AS segment_id,
       tp.travelerId AS traveller_id, tp.travelerType AS traveller_type,
       seg.departure.iataCode AS departure_code, seg.departure."at" AS departure_at,
       seg.arrival.iataCode AS arrival_code, seg.arrival."at" AS arrival_at, seg.carrierCode AS carrier,
       fd.cabin AS cabin, fd."class" AS fare_class, fd.includedCheckedBags.quantity AS checked_bags
FROM f
