"""Landing zone, client responses, ticket cards and CSV dimensions."""

import json

import pytest
from pyspark.sql import functions as F

from fareflow.operators import responses
from fareflow.plans import gold, landing
from fareflow.session import bounded_broadcast
from fareflow.sources import dimensions
from fareflow.sources import landing as landing_io


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _latest_files(spark, folder):
    best = {}
    for r in spark.read.parquet(f"{folder}/offer_files.parquet").collect():
        cur = best.get(r.file_name)
        if cur is None or (r.landed_at, r.content) > (cur.landed_at, cur.content):
            best[r.file_name] = r
    return best


def _valid_elements(content):
    try:
        v = json.loads(content)
    except (TypeError, ValueError):
        return None
    if not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
        return None
    return v


def test_raw_landing_rows_equal_parsed_files(spark, folder):
    want = []
    for name, r in _latest_files(spark, folder).items():
        elems = _valid_elements(r.content)
        if elems is None:
            continue
        if not elems:
            want.append((name, r.landed_at, None, None))
        for i, e in enumerate(elems):
            want.append((name, r.landed_at, i, json.dumps(e, sort_keys=True)))
    got = [
        (r.request_key, r.landed_at, r.position,
         None if r.offer_json is None else json.dumps(json.loads(r.offer_json), sort_keys=True))
        for r in landing.raw_offers_landing(spark, folder).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_landing_writes_one_file_per_request(spark, odd, scratch_dir):
    files = spark.read.parquet(f"{odd}/offer_files.parquet")
    landing_io.raw_offers_landing(files, f"{scratch_dir}/out", f"{scratch_dir}/quarantine")
    per_key = (
        spark.read.schema(landing_io.LANDED_OFFER_JSON_DDL).json(f"{scratch_dir}/out")
        .select("request_key", F.input_file_name().alias("f"))
        .groupBy("request_key").agg(F.countDistinct("f").alias("files"))
    )
    assert per_key.where("files > 1").count() == 0
    quarantined = spark.read.schema("file_name STRING, invalid_reason STRING").json(f"{scratch_dir}/quarantine")
    want = {n for n, r in _latest_files(spark, odd).items() if _valid_elements(r.content) is None}
    assert {r.file_name for r in quarantined.collect()} == want
    assert all(r.invalid_reason for r in quarantined.collect())


def test_responses_hold_every_key_and_its_tickets(spark, folder):
    got = {r.request_key: r for r in landing.search_responses(spark, folder).collect()}
    keys = {r.request_key for r in spark.read.parquet(f"{folder}/offers.parquet").select("request_key").distinct().collect()}
    assert set(got) == keys
    tickets = {}
    for t in gold.landed_tickets(
        spark.read.parquet(f"{folder}/offers.parquet"),
        spark.read.parquet(f"{folder}/airlines.parquet"),
        spark.read.parquet(f"{folder}/airports.parquet"),
    ).collect():
        tickets.setdefault(t.request_key, []).append(t)
    for key, row in got.items():
        parsed = json.loads(row.response)
        assert row.n_tickets == len(parsed) == len(tickets.get(key, []))
        if not parsed:
            assert row.response == "[]"
        else:
            assert all(e["classe"] == responses.ECONOMY_LABEL for e in parsed)
            assert list(parsed[0].keys())[:3] == ["aeroportDepart", "aeroportArrivee", "dateDepart"]


def test_ticket_cards_strings(spark, small):
    cards = landing.ticket_cards(spark, small).collect()
    assert cards
    for c in cards:
        assert c.title == f"{c.aeroportDepart} - {c.aeroportArrivee}".replace("None", "null")
        assert c.subtitle == f"{c.prix} {c.devise}".replace("None", "null")
        assert c.description.startswith("Prix : ")
        assert c.description.endswith(f"\nDate de d : {c.dateDepart if c.dateDepart is not None else 'null'}")
        assert c.classe == "ECONOMIQUE"


def test_csv_dimensions_keep_literal_text(spark, scratch_dir):
    # Odd airline rows made up for the test: null markers, padding, Cyrillic, repeats.
    rows = [("Air One", "A1"), ("Air One", "A1"), ("Backslash", "\\N"), ("Not Avail", "NA"), ("Zero", "04"),
            ("Dash", "-"), ("Padded  ", "PD "), ("Кириллица", "Ж1"), ('Quote "Q"', "Q,1"), ("", "EM")]
    airlines = spark.createDataFrame(rows, "Airline_name STRING, IATA STRING")
    dimensions.dimension_csv_sink(airlines, f"{scratch_dir}/airlines")
    back = dimensions.airline_csv_scan(spark, f"{scratch_dir}/airlines")
    assert sorted(back.collect(), key=repr) == sorted(airlines.collect(), key=repr)
    airports = spark.createDataFrame(
        [("CDG", "Paris", "Charles", "FR"), ("XXX", None, None, "ZZ"), ("ATH", "Athènes ", "A", "GR")],
        "IATA STRING, City STRING, Name STRING, Country STRING",
    )
    dimensions.dimension_csv_sink(airports.select("Country", "City", "Name", "IATA"), f"{scratch_dir}/airports")
    back = dimensions.airport_csv_scan(spark, f"{scratch_dir}/airports")
    assert sorted(back.collect(), key=repr) == sorted(airports.select("IATA", "City").collect(), key=repr)


def test_retention_filter_prunes_by_landing_date(spark, scratch_dir):
    import datetime as dt

    from fareflow.operators import retention

    # Made-up landings over three days, stored partitioned by landing date;
    # K5 lands exactly one day before the cut-off and is dropped.
    rows = [("K1", dt.datetime(2026, 1, 1, 10)), ("K2", dt.datetime(2026, 1, 2, 9, 30)),
            ("K3", dt.datetime(2026, 1, 3, 8)), ("K4", dt.datetime(2026, 1, 2, 8, 30)),
            ("K5", dt.datetime(2026, 1, 2, 9))]
    df = spark.createDataFrame(rows, "request_key STRING, landed_at TIMESTAMP").withColumn(
        "landed_date", F.to_date("landed_at"))
    df.write.partitionBy("landed_date").parquet(f"{scratch_dir}/landed")
    stored = spark.read.parquet(f"{scratch_dir}/landed")
    kept = retention.retention_filter(stored, dt.datetime(2026, 1, 3, 9))
    assert sorted(r.request_key for r in kept.collect()) == ["K2", "K3"]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(landed_date" in plan


def test_offers_of_a_busy_request_are_never_sorted_to_find_their_message(spark, monkeypatch):
    offers = spark.createDataFrame([("A", i) for i in range(50)] + [("B", 0)], "request_key STRING, n INT")
    usable = spark.createDataFrame([("A", "true"), ("A", "false"), ("C", "true")], "request_key STRING, escale STRING")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most in (1_000_000, 1):
            monkeypatch.setattr(landing, "bounded_broadcast", lambda df, most=most: bounded_broadcast(df, most))
            found = landing.triggered_offers(offers, usable)
            assert found.count() == 100
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
