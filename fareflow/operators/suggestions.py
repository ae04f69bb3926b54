"""Suggesting known cities for misheard or misspelt places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.operators import text

LONGEST_PLACE = 3


def _heard(tokens: Column, marker: str) -> Column:
    """Up to three tokens after the last ``marker`` that a word other than a
    marker follows, cut before the next marker; null without such a marker."""
    def follows(x: Column, i: Column) -> Column:
        after = F.get(tokens, i + 1)
        return F.when((x == marker) & after.isNotNull() & ~after.isin(*text.MARKERS), i)

    at = F.array_max(F.transform(tokens, follows))
    after = F.slice(tokens, at + 2, LONGEST_PLACE)
    stop = F.array_position(F.transform(after, lambda x: x.isin(*text.MARKERS)), True)
    return F.when(stop > 0, F.slice(after, F.lit(1), (stop - 1).cast("int"))).otherwise(after)


def place_suggestions(routed: DataFrame, airports: DataFrame, key: str = "request_id") -> DataFrame:
    """For every route end that a request names but no known city matches, the
    closest known city by edit distance: ``key, role, heard, suggestion,
    distance``.

    ``routed`` holds ``query_tokens``, ``origin`` and ``destination``.  What was
    heard may be the first one, two or three words after the marker; ties go to
    fewer words, then to the lowest city name.  Each distinct wording is compared
    once with the city names, which travel as one array of the small airport
    dimension."""
    roles = F.array(*[
        F.struct(F.lit(role).alias("role"), F.when(F.col(role).isNull(), _heard(F.col("query_tokens"), marker)).alias("words"))
        for role, marker in (("origin", "from"), ("destination", "to"))
    ])
    missing = routed.select(key, F.explode(roles).alias("r")).where("r.words IS NOT NULL").select(
        key, "r.role", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("r.words")),
            lambda n: F.struct(n.alias("words"), F.array_join(F.slice("r.words", F.lit(1), n), " ").alias("heard")),
        )).alias("c"),
    ).select(key, "role", "c.words", "c.heard")
    cities = text.place_names(airports).agg(F.collect_set("place").alias("cities"))
    nearest = missing.select("heard").distinct().join(F.broadcast(cities)).select(
        "heard", F.array_min(F.transform("cities", lambda c: F.struct(F.levenshtein("heard", c).alias("distance"), c.alias("place")))).alias("city")
    ).where("city IS NOT NULL")
    best = missing.join(nearest, "heard").groupBy(key, "role").agg(
        F.min(F.struct("city.distance", "words", "city.place", "heard")).alias("b")
    )
    return best.select(key, "role", "b.heard", F.col("b.place").alias("suggestion"), "b.distance")
