"""Travel dates from free date text, relative dates included.

Absolute dates are read with the date forms of ``text.date_parts_extract``.
A day and month without a year fall on their next occurrence on or after
the day the request arrived.  Relative phrases are counted from that day:
today, tomorrow, the day after tomorrow, in N days, next week.  The phrases
are matched on English tokens, so French text reaches them through the
lexicon (``demain`` is ``tomorrow``); the French phrases the lexicon leaves
unmapped are listed with them.

These rules need no examples; where there are some, ``datetags`` reads more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.keys import ns_to_timestamp
from fareflow.functions.timeparts import utc_date
from fareflow.operators import text

_B, _E = r"(?<![^ ])", r"(?![^ ])"
# Relative phrases over space-joined date tokens and their offsets in days,
# tried in this order.
RELATIVE_PHRASES = (
    (r"day after tomorrow|après tomorrow|apres tomorrow", 2),
    (r"tomorrow", 1),
    (r"today|tonight|aujourd hui|ce soir", 0),
    (r"next week|semaine prochaine|la semaine prochaine", 7),
)
_IN_DAYS = _B + r"(?:in|dans) ([0-9]{1,3}) (?:days?|jours?)" + _E


def relative_offset(date_text: Column) -> Column:
    """Days from the arrival day named by a relative phrase, or null."""
    offset = F.when(date_text.rlike(_IN_DAYS), F.regexp_extract(date_text, _IN_DAYS, 1).cast("int"))
    for pattern, days in reversed(RELATIVE_PHRASES):
        offset = F.when(date_text.rlike(_B + "(?:" + pattern + ")" + _E), F.lit(days)).otherwise(offset)
    return offset


def date_entity_extraction(normalized: DataFrame) -> DataFrame:
    """Adds ``anchor_date`` (the UTC day the request arrived),
    ``relative_days``, and ``day``, ``month``, ``year`` and ``travel_date``:
    from an absolute date when the text holds one (a missing year taken as the
    next occurrence), else from a relative phrase."""
    parts = text.date_parts_extract(normalized)
    anchor = utc_date(ns_to_timestamp(F.col("received_ns")))
    rel = relative_offset(F.array_join(F.col("date_tokens"), " "))

    def on(year: Column) -> Column:
        return F.try_to_date(F.format_string("%04d-%02d-%02d", year, F.col("month"), F.col("day")), "yyyy-MM-dd")

    this_year = on(F.year("anchor_date"))
    next_year = on(F.year("anchor_date") + 1)
    yearless = F.when(this_year >= F.col("anchor_date"), this_year).otherwise(next_year)
    absolute = (
        F.when(F.col("year").isNotNull(), on(F.col("year")))
        .when(F.col("day").isNotNull() & F.col("month").isNotNull(), yearless)
    )
    dated = parts.select("*", anchor.alias("anchor_date"), rel.alias("relative_days"))
    travel = F.coalesce(absolute, F.date_add(F.col("anchor_date"), F.col("relative_days")))
    return dated.select(
        *[c for c in dated.columns if c not in ("day", "month", "year")],
        travel.alias("travel_date"),
    ).select(
        "*",
        F.dayofmonth("travel_date").alias("day"),
        F.month("travel_date").alias("month"),
        F.year("travel_date").alias("year"),
    )
