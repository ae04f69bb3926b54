-- Landed offer rows within one day before the latest landing.
SELECT request_key, landed_at, id AS offer_id FROM offers
WHERE landed_at > (SELECT max(landed_at) FROM offers) - INTERVAL 1 DAY
  AND landed_at <= (SELECT max(landed_at) FROM offers)
