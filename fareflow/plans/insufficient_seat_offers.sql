-- Offers with fewer bookable seats than the passengers of their request key.
WITH r AS (
  SELECT request_key, id AS offer_id, numberOfBookableSeats AS seats,
         TRY_CAST(nullif(regexp_extract(request_key, '^.{16}([0-9]+)(true|false)[0-9]+$', 1), '') AS INTEGER) AS passengers
  FROM offers
)
SELECT request_key, offer_id, passengers, seats FROM r WHERE seats IS NOT NULL AND seats < passengers
