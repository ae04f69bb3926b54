"""Offer validation and request reports checked against plain Python rules."""

import re
from collections import Counter

import pytest
from fareflow.plans import reports
from fareflow.plans import requests as jobs
from fareflow.schemas import AIRLINES_DDL, AIRPORTS_DDL, LANDED_OFFER_DDL

from . import plain_rules as ref

PLAIN = re.compile(r"[0-9]+(\.[0-9]{0,2})?")


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _reasons(o, airline_codes, airport_codes):
    its, tps = o.itineraries, o.travelerPricings
    out = set()
    segs_of = [((i.segments if i is not None else None) or []) for i in (its or [])]
    if not its or any(i is None or not i.segments for i in its):
        out.add("no_itinerary")
    if any(len(s) > 2 for s in segs_of):
        out.add("bad_segment_count")
    if not tps:
        out.add("no_traveller")
    if any(t is None or not t.fareDetailsBySegment for t in (tps or [])):
        out.add("no_fare_detail")
    codes = [c for c in (o.validatingAirlineCodes or []) if c is not None]
    if not codes:
        out.add("no_validating_code")
    if not any(c in airline_codes for c in codes):
        out.add("unknown_airline")
    ends = []
    for segs in segs_of:
        for s in segs:
            ends.append(s.departure.iataCode if s is not None and s.departure is not None else None)
            ends.append(s.arrival.iataCode if s is not None and s.arrival is not None else None)
        for a, b in zip(segs, segs[1:]):
            x = a.arrival.iataCode if a is not None and a.arrival is not None else None
            y = b.departure.iataCode if b is not None and b.departure is not None else None
            if x is not None and y is not None and x != y:
                out.add("airport_change")
    if any(e is None or e not in airport_codes for e in ends):
        out.add("unknown_airport")
    total = o.price.grandTotal if o.price is not None else None
    if total is None or not PLAIN.fullmatch(total):
        out.add("bad_price")
    if o.price is None or o.price.currency is None:
        out.add("no_currency")
    return sorted(out)


def test_offer_validation_matches_plain_rules(spark, folder):
    offers = spark.read.parquet(f"{folder}/offers.parquet").collect()
    airline_codes = {r.IATA for r in spark.read.parquet(f"{folder}/airlines.parquet").collect()}
    airport_codes = {r.IATA for r in spark.read.parquet(f"{folder}/airports.parquet").collect()}
    want = Counter((o.request_key, o.landed_at, o.id, tuple(_reasons(o, airline_codes, airport_codes))) for o in offers)
    got = Counter((r.request_key, r.landed_at, r.offer_id, tuple(r.reasons))
                  for r in reports.offer_validation(spark, folder).collect())
    assert got == want


def test_top_routes_and_unknown_tokens(spark, folder):
    resolved = jobs.request_resolve(spark, folder).collect()
    pairs = Counter((r.origin, r.destination) for r in resolved if r.reject_reason is None)
    ranked = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode()))[:20]
    got = [(r.rank, r.origin, r.destination, r.requests) for r in reports.top_routes_by_requests(spark, folder).collect()]
    assert sorted(got) == [(i + 1, o, d, n) for i, ((o, d), n) in enumerate(ranked)]

    lexicon = {r.token: r.english for r in spark.read.parquet(f"{folder}/lexicon.parquet").collect()}
    known = set(lexicon) | set(lexicon.values()) | {"from", "to"}
    place_set = ref.places([r.City for r in spark.read.parquet(f"{folder}/airports.parquet").collect()])
    requests_using, uses = Counter(), Counter()
    for r in jobs.request_text_normalize(spark, folder).collect():
        qt = r.query_tokens or []
        covered = {p + k for p, _, n in ref.mentions(qt, place_set) for k in range(n)}
        seen = set()
        for p, t in enumerate(qt):
            if t in known or t.isascii() and t.isdigit() or p in covered:
                continue
            uses[t] += 1
            seen.add(t)
        for t in seen:
            requests_using[t] += 1
    ranked = sorted(requests_using.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    got = [(r.rank, r.token, r.requests, r.occurrences) for r in reports.unknown_token_report(spark, folder).collect()]
    assert sorted(got) == [(i + 1, t, n, uses[t]) for i, (t, n) in enumerate(ranked)]
