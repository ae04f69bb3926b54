-- Lowest price per landing of keys landed at least twice, with its change.
WITH l AS (
  SELECT request_key, landed_at, count(*) AS offers,
         min(CASE WHEN regexp_full_match(price.grandTotal, '[0-9]+(\.[0-9]{0,2})?')
                  THEN TRY_CAST(price.grandTotal AS DECIMAL(12,2)) END) AS min_price
  FROM offers GROUP BY request_key, landed_at
), w AS (
  SELECT *, count(*) OVER (PARTITION BY request_key) AS landings,
         lag(min_price) OVER (PARTITION BY request_key ORDER BY landed_at) AS prev
  FROM l
)
SELECT request_key, landed_at, offers, min_price, CAST(min_price - prev AS DECIMAL(12,2)) AS change
FROM w WHERE landings >= 2
