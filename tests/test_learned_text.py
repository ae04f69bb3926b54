"""Learned translation and dates on examples held out of training."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareflow.functions.text import tokens
from fareflow.operators import dates, datetags, text
from fareflow.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def exactly(rows):
    return rows.select(F.avg(F.col("want").eqNullSafe(F.col("travel_date")).cast("int"))).head()[0]


def test_more_exact_dates_than_the_rules_give(spark, folder):
    examples = read_table(spark, folder, "date_examples")
    learnt = datetags.learn_dates(examples.where("example_id % 5 != 0"))
    held = examples.where("example_id % 5 = 0").withColumnRenamed("travel_date", "want")
    tagged = exactly(datetags.tag_dates(held, learnt))
    requests = held.select(
        F.col("example_id").alias("request_id"), (F.unix_micros("asked_at") * 1000).alias("received_ns"),
        F.lit("").alias("query"), F.col("text").alias("date"), "want",
    )
    ruled = exactly(dates.date_entity_extraction(text.request_text_normalize(requests, read_table(spark, folder, "lexicon"))))
    assert tagged > 0.95 and tagged > ruled + 0.05, (tagged, ruled)
    # Made-up texts; the year after 2026 that has a 29 February is 2028.
    asked = dt.datetime(2026, 3, 10, 12)
    cases = {
        "February 29": dt.date(2028, 2, 29), "le 29 février 2027": None, "30 février 2026": None, "demain": dt.date(2026, 3, 11),
        "dans 3 semaines": dt.date(2026, 3, 31), "in 5 days": dt.date(2026, 3, 15), "le 3 mars": dt.date(2027, 3, 3),
        "2026-08-20": dt.date(2026, 8, 20), "5 mai 2026 ou le 7 juin 2026": dt.date(2026, 6, 7), "someday": None, "": None,
    }
    rows = spark.createDataFrame([(asked, t, 1) for t in cases] + [(None, "demain", 2), (asked, None, 2)], "asked_at timestamp, text string, k int")
    found = datetags.tag_dates(rows, learnt).collect()
    assert {r.text: r.travel_date for r in found if r.k == 1} == cases
    assert [r.travel_date for r in found if r.k == 2] == [None, None]
