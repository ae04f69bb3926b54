-- Segment count and ISO-8601 duration in minutes of every itinerary.
WITH i AS (
  SELECT request_key, id AS offer_id, CAST(generate_subscripts(itineraries, 1) - 1 AS INTEGER) AS itinerary_index,
         unnest(itineraries) AS it
  FROM offers
), d AS (
  SELECT *, it.duration AS dur FROM i
)
SELECT request_key, offer_id, itinerary_index, CAST(len(it.segments) AS INTEGER) AS segments,
       CASE WHEN regexp_full_match(dur, 'P(([0-9]+)D)?(T(([0-9]+)H)?(([0-9]+)M)?)?')
             AND dur NOT IN ('P', 'PT') AND NOT suffix(dur, 'T')
            THEN coalesce(TRY_CAST(nullif(regexp_extract(dur, 'P([0-9]+)D', 1), '') AS BIGINT), 0) * 1440
               + coalesce(TRY_CAST(nullif(regexp_extract(dur, 'T([0-9]+)H', 1), '') AS BIGINT), 0) * 60
               + coalesce(TRY_CAST(nullif(regexp_extract(dur, '([0-9]+)M', 1), '') AS BIGINT), 0)
       END AS duration_minutes
FROM d
