-- Per first validating code: segments flown, and those flown by another carrier; a null share without segments.
WITH s AS (
  SELECT validatingAirlineCodes[1] AS code,
         coalesce(flatten(list_transform(itineraries, lambda i: coalesce(i.segments, []))), []) AS segs
  FROM offers WHERE validatingAirlineCodes[1] IS NOT NULL
), n AS (
  SELECT code, sum(len(segs))::BIGINT AS segments,
         sum(len(list_filter(segs, lambda x: x.carrierCode IS NULL OR x.carrierCode <> code)))::BIGINT AS other_carrier
  FROM s GROUP BY code
)
SELECT code, segments, other_carrier, CASE WHEN segments > 0 THEN other_carrier / segments END AS share FROM n
