WITH counting AS (
    SELECT itineraries[1].segments AS segs, price.currency AS currency, len(travelerPricings)::INTEGER AS party,
        TRY_CAST(price.grandTotal AS DECIMAL(12, 2)) AS amount,
        TRY_CAST(itineraries[1].segments[1].departure.at[1:10] AS DATE) AS departure_date
    FROM offers
    WHERE len(itineraries) = 1 AND len(itineraries[1].segments) > 0 AND len(travelerPricings) > 0
        AND price.currency IS NOT NULL AND regexp_full_match(price.grandTotal, '[0-9]+(\.[0-9]{0,2})?')
), flights AS (
    SELECT DISTINCT segs[1].departure.iataCode AS o, segs[1].arrival.iataCode AS d, departure_date, currency, party, amount,
        TRY_CAST(segs[1].departure.at AS TIMESTAMP) AS leaves, TRY_CAST(segs[1].arrival.at AS TIMESTAMP) AS lands
    FROM counting WHERE len(segs) = 1
), split AS (
    SELECT a.o AS origin, b.d AS destination, a.departure_date, a.currency, a.party, min(a.amount + b.amount) AS split_price
    FROM flights a JOIN flights b ON a.d = b.o AND a.currency = b.currency AND a.party = b.party AND a.o <> b.d
        AND b.leaves BETWEEN a.lands + INTERVAL 1 HOUR AND a.lands + INTERVAL 24 HOUR
    WHERE a.departure_date IS NOT NULL
    GROUP BY ALL
), through AS (
    SELECT segs[1].departure.iataCode AS origin, segs[-1].arrival.iataCode AS destination, departure_date, currency, party,
        min(amount) AS through_price
    FROM counting GROUP BY ALL
)
SELECT origin, destination, departure_date, currency, party, split_price, through_price
FROM split LEFT JOIN through USING (origin, destination, departure_date, currency, party)
