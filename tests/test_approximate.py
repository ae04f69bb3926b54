"""Approximate jobs stay within their stated error of exact answers."""

import math

from fareflow.plans import reports

from .helpers import duck

EXACT_QUANTILES = """
WITH r AS (
  SELECT itineraries[1].segments[1].departure.iataCode AS origin,
         itineraries[1].segments[len(itineraries[1].segments)].arrival.iataCode AS destination,
         price.currency AS currency,
         CASE WHEN regexp_full_match(price.grandTotal, '[0-9]+(\\.[0-9]{0,2})?')
              THEN TRY_CAST(price.grandTotal AS DOUBLE) END AS price
  FROM offers WHERE coalesce(len(itineraries[1].segments), 0) > 0
)
SELECT origin, destination, currency, list_sort(list(price)) AS prices FROM r WHERE price IS NOT NULL GROUP BY ALL
"""

EXACT_DISTINCT = """
SELECT itineraries[1].segments[1].departure.iataCode AS origin, count(*) AS offers,
       count(DISTINCT itineraries[1].segments[len(itineraries[1].segments)].arrival.iataCode) AS destinations,
       count(DISTINCT request_key) AS requests
FROM offers WHERE coalesce(len(itineraries[1].segments), 0) > 0 GROUP BY 1
"""


def _q(prices, q):
    return prices[max(math.ceil(q * len(prices)), 1) - 1]


def test_quantiles_within_two_percent(spark, small):
    exact = {(r[0], r[1], r[2]): r[3] for r in duck(small).execute(EXACT_QUANTILES).fetchall()}
    got = reports.route_fare_quantiles(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        prices = exact[(r.origin, r.destination, r.currency)]
        assert r.n == len(prices)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            want = _q(prices, q)
            assert abs(v - want) <= 0.02 * abs(want) + 1e-9


def test_distinct_estimates_within_five_percent(spark, small):
    exact = {r[0]: r[1:] for r in duck(small).execute(EXACT_DISTINCT).fetchall()}
    got = reports.distinct_estimates_per_origin(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        offers, dests, reqs = exact[r.origin]
        assert r.offers == offers
        for est, want in ((r.destinations, dests), (r.requests, reqs)):
            assert abs(est - want) <= 0.05 * want and est >= 1
