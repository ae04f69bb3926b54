"""Relative and year-less travel dates (hand-written texts, made up for the test)."""

import datetime as dt

from fareflow.operators import dates, text

LEXICON = [("demain", "tomorrow"), ("le", "the"), ("novembre", "november"), ("mars", "march")]
# Arrival 2026-03-10 12:00 UTC in nanoseconds.
ARRIVAL_NS = int(dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000_000

CASES = [
    ("demain", dt.date(2026, 3, 11), 1),
    ("tomorrow", dt.date(2026, 3, 11), 1),
    ("the day after tomorrow", dt.date(2026, 3, 12), 2),
    ("après-demain", dt.date(2026, 3, 12), 2),
    ("in 5 days", dt.date(2026, 3, 15), 5),
    ("dans 3 jours", dt.date(2026, 3, 13), 3),
    ("today", dt.date(2026, 3, 10), 0),
    ("next week", dt.date(2026, 3, 17), 7),
    ("le 3 mars", dt.date(2027, 3, 3), None),
    ("le 21 novembre", dt.date(2026, 11, 21), None),
    ("21 novembre 2027", dt.date(2027, 11, 21), None),
    ("30 février 2026", None, None),
    ("someday", None, None),
]


def test_relative_and_yearless_dates(spark):
    rows = [(i, ARRIVAL_NS, "", d) for i, (d, _, _) in enumerate(CASES)]
    reqs = spark.createDataFrame(rows, "request_id BIGINT, received_ns BIGINT, query STRING, date STRING")
    lexicon = spark.createDataFrame(LEXICON, "token STRING, english STRING")
    got = {r.request_id: (r.travel_date, r.relative_days)
           for r in dates.date_entity_extraction(text.request_text_normalize(reqs, lexicon)).collect()}
    for i, (d, want, rel) in enumerate(CASES):
        assert got[i][0] == want, d
        if want is not None and rel is not None:
            assert got[i][1] == rel, d
