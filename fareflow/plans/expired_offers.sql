-- Offers whose last ticketing date passed before the UTC day they landed.
WITH r AS (
  SELECT request_key, landed_at, id AS offer_id,
         TRY_STRPTIME(lastTicketingDate, '%Y-%m-%d')::DATE AS ltd,
         CAST(timezone('UTC', landed_at) AS DATE) AS landed_day
  FROM offers
)
SELECT request_key, landed_at, offer_id, ltd AS lastTicketingDate, CAST(landed_day - ltd AS INTEGER) AS days_overdue
FROM r WHERE ltd IS NOT NULL AND ltd < landed_day
