-- Offers that no other offer of the same request and currency beats.
WITH o AS (
  SELECT request_key, price.currency AS currency,
         CASE WHEN regexp_full_match(price.grandTotal, '[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(price.grandTotal AS DECIMAL(12,2)) END AS price,
         itineraries[1].duration AS d, len(itineraries[1].segments) - 1 AS stops
  FROM offers
), t AS (
  SELECT request_key, currency, price, stops,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(d, '([0-9]+)D', 1), '') AS BIGINT), 0) * 1440
         + COALESCE(TRY_CAST(NULLIF(regexp_extract(d, '([0-9]+)H', 1), '') AS BIGINT), 0) * 60
         + COALESCE(TRY_CAST(NULLIF(regexp_extract(d, '([0-9]+)M', 1), '') AS BIGINT), 0) AS minutes
  FROM o WHERE regexp_full_match(d, 'P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?)?') AND d NOT IN ('P') AND d NOT LIKE '%T'
), c AS (
  SELECT request_key, currency, price, minutes, stops, count(*) AS offers FROM t
  WHERE currency IS NOT NULL AND price IS NOT NULL AND minutes IS NOT NULL AND stops >= 0 GROUP BY ALL
)
SELECT request_key, currency, price, minutes, stops, offers FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM c b WHERE b.request_key = c.request_key AND b.currency = c.currency
    AND b.price <= c.price AND b.minutes <= c.minutes AND b.stops <= c.stops
    AND (b.price < c.price OR b.minutes < c.minutes OR b.stops < c.stops)
)
