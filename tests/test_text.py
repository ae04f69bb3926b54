"""Request text jobs checked row by row against a plain-Python statement of
the same rules, plus hand-written cases."""

import pytest
from pyspark.sql import functions as F

from fareflow.operators import search, text
from fareflow.plans import requests as jobs

from . import plain_rules as ref


def _inputs(spark, folder):
    rows = spark.read.parquet(f"{folder}/search_requests.parquet").dropDuplicates(["request_id"]).collect()
    lexicon = {r.token: r.english for r in spark.read.parquet(f"{folder}/lexicon.parquet").collect()}
    cities = [r.City for r in spark.read.parquet(f"{folder}/airports.parquet").collect()]
    expected = {}
    for r in rows:
        body = ref.json_object(r.body)
        if body is None:
            continue
        q = body.get("query") if isinstance(body.get("query"), str) else None
        d = body.get("date") if isinstance(body.get("date"), str) else None
        expected[r.request_id] = (ref.normalize(q, lexicon), ref.normalize(d, lexicon), q is not None, d is not None)
    return expected, ref.places(cities)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_tokens_match_plain_rules(spark, folder):
    expected, _ = _inputs(spark, folder)
    got = {r.request_id: (r.query_tokens, r.date_tokens) for r in jobs.request_text_normalize(spark, folder).collect()}
    assert set(got) == set(expected)
    for rid, (qt, dtk, _, _) in expected.items():
        assert got[rid] == (qt, dtk), rid


def test_mentions_routes_and_dates_match_plain_rules(spark, folder):
    expected, place_set = _inputs(spark, folder)
    got_mentions = {}
    for r in jobs.location_mentions(spark, folder).collect():
        got_mentions.setdefault(r.request_id, []).append((r.position, r.place, r.length))
    routes = {r.request_id: (r.origin, r.destination) for r in jobs.route_extract(spark, folder).collect()}
    dates = {r.request_id: (r.day, r.month, r.year, r.travel_date) for r in jobs.travel_date_extract(spark, folder).collect()}
    for rid, (qt, dtk, has_q, has_d) in expected.items():
        found = ref.mentions(qt, place_set)
        assert sorted(got_mentions.get(rid, [])) == found, rid
        if has_q:
            assert routes[rid] == ref.route(qt, found), rid
        else:
            assert rid not in routes
        if has_d:
            d, m, y = ref.date_parts(dtk)
            assert dates[rid] == (d, m, y, ref.calendar_date(d, m, y)), rid
        else:
            assert rid not in dates


# Hand-written request texts, made up for the test.
ROUTE_CASES = [
    ("from Paris to Madrid", "paris", "madrid"),
    ("I want to go from Paris to Madrid", "paris", "madrid"),
    ("Je veux aller de Londres à Athènes", "london", "athens"),
    ("from Boston to New York", "boston", "new york"),
    ("to Los Angeles from Rome", "rome", "los angeles"),
    ("from Paris to Madrid, no, to Rome", "paris", "rome"),
    ("Vol d'Amsterdam à Rome pour deux", "amsterdam", "rome"),
    ("from Atlantis to Madrid", None, "madrid"),
    ("", None, None),
    ("FROM   PARIS\tTO madrid", "paris", "madrid"),
]

DATE_CASES = [
    ("November 1st 2022", "2022-11-01"),
    ("le 1er novembre 2022", "2022-11-01"),
    ("2022-11-01", "2022-11-01"),
    ("15th of March 2023", "2023-03-15"),
    ("05/03/2023", "2023-03-05"),
    ("1 November 2022 or 3 December", "2022-12-03"),
    ("le 3 mars", None),
    ("30 février 2023", None),
    ("demain", None),
    ("", None),
]

LEXICON = [("de", "from"), ("d", "from"), ("à", "to"), ("pour", "to"), ("londres", "london"),
           ("athènes", "athens"), ("1er", "1"), ("novembre", "november"), ("mars", "march"),
           ("février", "february"), ("le", "the"), ("deux", "2")]
CITIES = ["Paris", "Madrid", "London", "Athens", "Boston", "New York", "Los Angeles", "Rome", "Amsterdam", None]


def _hand_requests(spark, queries, dates):
    rows = [(i, 0, q, d) for i, (q, d) in enumerate(zip(queries, dates))]
    return spark.createDataFrame(rows, "request_id BIGINT, received_ns BIGINT, query STRING, date STRING")


def test_hand_written_routes(spark):
    lexicon = spark.createDataFrame(LEXICON, "token STRING, english STRING")
    airports = spark.createDataFrame([(f"A{i:02d}", c) for i, c in enumerate(CITIES)], "IATA STRING, City STRING")
    reqs = _hand_requests(spark, [c[0] for c in ROUTE_CASES], ["" for _ in ROUTE_CASES])
    routed = search.routed_requests(text.request_text_normalize(reqs, lexicon), airports)
    got = {r.request_id: (r.origin, r.destination) for r in routed.collect()}
    for i, (_, origin, destination) in enumerate(ROUTE_CASES):
        assert got[i] == (origin, destination), ROUTE_CASES[i]


def test_hand_written_dates(spark):
    lexicon = spark.createDataFrame(LEXICON, "token STRING, english STRING")
    reqs = _hand_requests(spark, ["" for _ in DATE_CASES], [c[0] for c in DATE_CASES])
    dated = text.iso_date_assemble(text.date_parts_extract(text.request_text_normalize(reqs, lexicon)))
    got = {r.request_id: r.iso for r in dated.select("request_id", F.date_format("travel_date", "yyyy-MM-dd").alias("iso")).collect()}
    for i, (_, iso) in enumerate(DATE_CASES):
        assert got[i] == iso, DATE_CASES[i]
