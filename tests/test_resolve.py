"""Request resolution, funnel and search matching checked against plain rules."""

import pytest
from pyspark.sql import functions as F

from fareflow.plans import reports
from fareflow.plans import requests as jobs

from . import plain_rules as ref


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _expected(spark, folder):
    lexicon = {r.token: r.english for r in spark.read.parquet(f"{folder}/lexicon.parquet").collect()}
    airports = spark.read.parquet(f"{folder}/airports.parquet").collect()
    codes = {}
    for a in airports:
        if a.City is not None:
            place = " ".join(ref.tokens(a.City))
            codes[place] = min(codes.get(place, a.IATA), a.IATA)
    place_set = ref.places([a.City for a in airports])
    intake = {r.request_id: r for r in jobs.request_intake(spark, folder).collect()}
    out = {}
    for rid, r in intake.items():
        qt, dtk = ref.normalize(r.query, lexicon), ref.normalize(r.date, lexicon)
        origin, destination = ref.route(qt, ref.mentions(qt, place_set))
        oc, dc = codes.get(origin), codes.get(destination)
        d, m, y = ref.date_parts(dtk)
        day = ref.calendar_date(d, m, y)
        reason = r.reject_reason
        if reason is None:
            if origin is None or destination is None:
                reason = "no_route"
            elif oc is None or dc is None:
                reason = "unknown_city"
            elif day is None:
                reason = "bad_date"
        key = None
        if reason is None:
            key = f"{oc}{dc}{day.isoformat()}{r.nbPassengers}{r.escale}{r.received_ns}"
        out[rid] = (origin, destination, oc, dc, day, reason, key)
    return out


def test_resolution_matches_plain_rules(spark, folder):
    expected = _expected(spark, folder)
    got = {
        r.request_id: (r.origin, r.destination, r.origin_code, r.destination_code, r.travel_date,
                       r.reject_reason, r.request_key)
        for r in jobs.request_resolve(spark, folder).collect()
    }
    assert got == expected


def test_funnel_shares_sum_to_one(spark, folder):
    rows = reports.request_funnel(spark, folder).collect()
    total = jobs.request_resolve(spark, folder).count()
    assert sum(r.requests for r in rows) == total
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_search_pairs_match_keys(spark, folder):
    """Every pair equals a brute-force match on route, day and adult count."""
    accepted = [r for r in jobs.request_resolve(spark, folder).collect() if r.reject_reason is None]
    offers = spark.read.parquet(f"{folder}/offers.parquet").collect()
    want = []
    for o in offers:
        its = o.itineraries or []
        segs = (its[0].segments or []) if its and its[0] is not None else []
        if not segs:
            continue
        adults = sum(1 for t in (o.travelerPricings or []) if t is not None and t.travelerType == "ADULT")
        o_code = segs[0].departure.iataCode if segs[0] and segs[0].departure else None
        d_code = segs[-1].arrival.iataCode if segs[-1] and segs[-1].arrival else None
        at = segs[0].departure.at if segs[0] and segs[0].departure else None
        for a in accepted:
            if (o_code == a.origin_code and d_code == a.destination_code and at is not None
                    and at.startswith(a.travel_date.isoformat()) and adults == a.nbPassengers):
                want.append((a.request_id, a.request_key, o.request_key, o.landed_at, o.id))
    got = [tuple(r) for r in jobs.offer_search_join(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_gateway_tickets_equal_union_of_single_requests(spark, small):
    """Running requests one at a time and uniting the results gives the same bag."""
    tables = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in
              ("search_requests", "lexicon", "airports", "offers", "airlines")}

    def run(raw):
        return jobs.gateway_tickets(raw, tables["lexicon"], tables["airports"], tables["offers"], tables["airlines"])

    whole = run(tables["search_requests"])
    ids = [r.request_id for r in whole.select("request_id").distinct().orderBy("request_id").limit(4).collect()]
    assert ids
    for rid in ids:
        alone = run(tables["search_requests"].where(F.col("request_id") == rid))
        assert sorted(alone.collect()) == sorted(whole.where(F.col("request_id") == rid).collect())
