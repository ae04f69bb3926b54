"""Hand-written cases for rules that are easy to get nearly right."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from fareflow.functions.jsontext import is_object, object_array_size, parse
from fareflow.functions.keys import key_flag
from fareflow.functions.prices import plain_price
from fareflow.operators.network import codeshare_share
from fareflow.operators.retention import retention_filter
from fareflow.sources import landing
from fareflow.streaming.common import stream_table


def test_only_one_whole_json_value_counts(spark):
    # Made-up texts, most of them damaged on purpose.
    sizes = {
        "[]": 0, ' [{"a":1}, {}] ': 2, '[{"a":1}] xyz': None, '[{"a":1}][{"b":2}]': None, '[{"a":1}],[{"b":2}]': None,
        "[{}] ]": None, "[{}]}": None, '[{"a":1': None, "[1]": None, "{}": None, "": None, "null": None, "[{'a': True}]": None,
    }
    rows = spark.createDataFrame([(t,) for t in sizes], "t string").select("t", object_array_size("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == sizes
    objects = {'{"a":1}': True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False, "{}]": False, "{}}": False, "[]": False, "": False}
    rows = spark.createDataFrame([(t,) for t in objects], "t string").select("t", is_object(parse("t")).alias("is")).collect()
    assert {r.t: r["is"] for r in rows} == objects


def test_a_large_file_of_ordinary_offers_is_valid(spark):
    text = F.concat(F.lit("["), F.array_join(F.array_repeat(F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 1_000_000), F.lit('"}')), 20), ","), F.lit("]"))
    assert spark.range(1).select(object_array_size(text).alias("n")).head().n == 20


def test_a_second_landing_on_a_day_keeps_the_first(spark, scratch_dir):
    day = dt.datetime(2026, 1, 2, 12)
    ddl = "file_name string, landed_at timestamp, content string"
    for rows in ([("A", day, '[{"id":"1"}]'), ("B", day, '[{"id":"2"}]'), ("C", day, "cut [")], [("B", day, '[{"id":"3"}]'), ("D", day, "[]")]):
        landing.raw_offers_landing(spark.createDataFrame(rows, ddl), f"{scratch_dir}/out", f"{scratch_dir}/bad")
    found = {(r.request_key, r.offer_json) for r in landing.landed_offers_scan(spark, f"{scratch_dir}/out").collect()}
    assert found == {("A", '{"id":"1"}'), ("B", '{"id":"3"}'), ("D", None)}
    assert [r.file_name for r in spark.read.json(f"{scratch_dir}/bad").collect()] == ["C"]


def test_retention_counts_utc_dates_on_any_machine(spark, monkeypatch):
    rows = spark.sql("select timestamp'2026-01-02 20:00:00' as landed_at, date'2026-01-02' as landed_date")
    zone = os.environ.get("TZ")
    try:
        monkeypatch.setenv("TZ", "Asia/Tokyo")
        time.tzset()
        as_of = dt.datetime(2026, 1, 3, 19, tzinfo=dt.UTC).astimezone().replace(tzinfo=None)
        assert retention_filter(rows, as_of).count() == 1
    finally:
        monkeypatch.undo()
        assert os.environ.get("TZ") == zone
        time.tzset()


def test_streams_read_a_file_and_a_folder_of_parts(spark, small, scratch_dir):
    want = spark.read.parquet(f"{small}/job_messages.parquet")
    want.repartition(3).write.parquet(f"{scratch_dir}/job_messages.parquet")
    for n, folder in enumerate((small, scratch_dir)):
        stream = stream_table(spark, folder, "job_messages").writeStream.format("memory").queryName(f"messages_{n}")
        stream.option("checkpointLocation", f"{scratch_dir}/state-{n}").trigger(availableNow=True).start().awaitTermination()
        assert spark.table(f"messages_{n}").count() == want.count()


def test_codes_without_segments_keep_their_row(spark):
    rows = [(["AA"], [{"segments": [{"carrierCode": "AA"}, {"carrierCode": None}, {"carrierCode": "BB"}]}]), (["CC"], None), (["CC"], [{"segments": None}]), ([], None)]
    ddl = "validatingAirlineCodes array<string>, itineraries array<struct<segments: array<struct<carrierCode: string>>>>"
    found = codeshare_share(spark.createDataFrame(rows, ddl)).collect()
    assert {tuple(r) for r in found} == {("AA", 3, 2, 2 / 3), ("CC", 0, 0, None)}


def test_a_line_break_does_not_end_a_price_or_key(spark):
    rows = spark.createDataFrame([("12.50", "Ktrue12"), ("12.50\n", "Ktrue12\n")], "price string, key string")
    assert [tuple(map(str, r)) for r in rows.select(plain_price("price"), key_flag("key")).collect()] == [("12.50", "true"), ("None", "None")]
