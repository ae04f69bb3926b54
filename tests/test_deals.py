"""Expected fares, suggested places, stored tickets and stalled requests."""

import datetime as dt
import json
import math
from statistics import median

from pyspark.sql import functions as F

from fareflow.operators import suggestions
from fareflow.plans import gold, reports, requests
from fareflow.schemas import LANDED_OFFER_DDL
from fareflow.sources import tickets as store
from fareflow.streaming import monitors


def test_expected_fares_beat_the_currency_median(spark, data_dir):
    rows = reports.expected_fares(spark, str(data_dir / "sf0.01")).collect()
    assert len(rows) > 5000 and all(r.expected_price > 0 for r in rows)
    prices = {}
    for r in rows:
        prices.setdefault(r.currency, []).append(float(r.price))
    medians = {c: median(p) for c, p in prices.items()}
    learned = sum(abs(math.log(float(r.price) / r.expected_price)) for r in rows)
    plain = sum(abs(math.log(float(r.price) / medians[r.currency])) for r in rows)
    assert learned < 0.85 * plain


def test_expected_fare_ignores_the_own_request(spark, scratch_dir):
    # Two made-up requests: each must be priced from the other alone.
    leg = {"departure": {"iataCode": "AAA"}, "arrival": {"iataCode": "BBB"}}
    offers = [
        {"request_key": k, "id": "1", "itineraries": [{"segments": [leg]}], "price": {"grandTotal": p}}
        for k, p in [("one", "100"), ("one", "100"), ("two", "400"), ("none", "x")]
    ]
    spark.createDataFrame(offers, LANDED_OFFER_DDL).write.parquet(f"{scratch_dir}/offers.parquet")
    got = {r.request_key: round(r.expected_price, 6) for r in reports.expected_fares(spark, scratch_dir).collect()}
    assert got == {"one": 400, "two": 100}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_places_are_the_closest(spark, small, scratch_dir):
    # Made-up requests with misspelt, misheard, unfinished and missing places.
    queries = ["a flight from Pariss to Lodnon", "from nwe york cty to", "to xq from from ATHNS please now", "to Barcelone to to rme", "fly"]
    bodies = [(i, i, json.dumps({"query": q, "date": "tomorrow"})) for i, q in enumerate(queries)]
    spark.createDataFrame(bodies, "request_id BIGINT, received_ns BIGINT, body STRING").write.parquet(f"{scratch_dir}/search_requests.parquet")
    for table in ("airports", "lexicon"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    cities = {r.place for r in requests.first_airport_per_city(spark, scratch_dir).collect() if r.place and len(r.place.split(" ")) <= 3}
    tokens = {r.request_id: r.query_tokens for r in requests.request_text_normalize(spark, scratch_dir).collect()}
    want = {}
    for r in requests.route_extract(spark, scratch_dir).collect():
        words = tokens[r.request_id]
        for role, marker in (("origin", "from"), ("destination", "to")):
            starts = [i + 1 for i, w in enumerate(words[:-1]) if w == marker and words[i + 1] not in ("from", "to")]
            if r[role] is not None or not starts:
                continue
            after = words[starts[-1]:][:3]
            end = next((i for i, w in enumerate(after) if w in ("from", "to")), len(after))
            heard = [" ".join(after[:n]) for n in range(1, end + 1)]
            d, n, place = min((_distance(h, c), n, c) for n, h in enumerate(heard) for c in cities)
            want[r.request_id, role] = (heard[n], place, d)
    got = {(r.request_id, r.role): (r.heard, r.suggestion, r.distance) for r in requests.place_suggestions(spark, scratch_dir).collect()}
    assert want and got == want


def test_no_suggestions_without_cities(spark):
    routed = spark.createDataFrame([(1, ["from", "pariss"], None, None)],
                                   "request_id BIGINT, query_tokens ARRAY<STRING>, origin STRING, destination STRING")
    airports = spark.createDataFrame([], "IATA STRING, City STRING")
    assert suggestions.place_suggestions(routed, airports).count() == 0


def test_rerun_replaces_a_request_that_lost_its_tickets(spark, small, scratch_dir):
    path = f"{scratch_dir}/tickets"
    tickets = gold.ticket_files_from_landings(spark, small, path)
    before = tickets.collect()
    assert sorted(gold.ticket_files_from_landings(spark, small, path).collect(), key=repr) == sorted(before, key=repr)
    lost = before[0].request_key
    store.replace_requests(spark.createDataFrame([(lost,)], "request_key STRING"),
                           store.stored_tickets(spark, path).limit(0), path)
    after = store.stored_tickets(spark, path).select(*tickets.columns).collect()
    assert sorted(after, key=repr) == sorted((r for r in before if r.request_key != lost), key=repr)
    assert store.stored_requests(spark, path).where(F.col("request_key") == lost).count() == 1


def test_a_landing_in_a_later_batch_clears_its_message(spark, scratch_dir):
    noon = dt.datetime(2026, 1, 1, 12)
    folder, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    message, landing = "message_id BIGINT, sent_at TIMESTAMP, body STRING", "request_key STRING, landed_at TIMESTAMP"

    def arrive(messages, landings):
        spark.createDataFrame(messages, message).write.mode("append").parquet(f"{folder}/messages")
        spark.createDataFrame(landings, landing).write.mode("append").parquet(f"{folder}/landings")
        monitors.stalled_requests_stream(
            spark.readStream.schema(message).parquet(f"{folder}/messages"),
            spark.readStream.schema(landing).parquet(f"{folder}/landings"), out, ckpt,
        ).awaitTermination()

    def stalled(minutes):
        return {r.message_id for r in monitors.stalled_result(spark, out, noon + dt.timedelta(minutes=minutes)).collect()}

    arrive([(1, noon, '{"filename": "K1"}'), (2, noon, '{"filename": "K2"}')], [])
    assert stalled(5) == set()
    arrive([], [("K1", noon + dt.timedelta(minutes=10)), ("K2", noon + dt.timedelta(minutes=61))])
    assert stalled(90) == {2}
