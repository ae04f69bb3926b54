"""Reading routes and dates out of free request text.

Request text is cut into lower-cased tokens, French words are mapped to
English through the lexicon, places are found where token 1- to 3-grams
equal a known city name, and the place after each ``from``/``to`` marker
gives the route.  Dates are read from the date tokens with a fixed set of
forms.  These stand in for hosted translation and entity services.

Lexicon and place lookups are equi-joins against small broadcast tables on
tokens exploded with their positions; the tokens are then regrouped per
request.  The request rows come in hash-partitioned by ``request_id`` (from
deduplication), and generators and broadcast joins keep that partitioning,
so regrouping and joining back by ``request_id`` add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.text import tokens
from fareflow.session import bounded_broadcast

MARKERS = ("from", "to")

# English month names, January first.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _last(arr: Column) -> Column:
    return F.get(arr, F.size(arr) - 1)


def _first(arr: Column) -> Column:
    return F.get(arr, F.lit(0))


# ---------------------------------------------------------------- tokens
#
# Both passes below explode one row per token and regroup per request.  The
# request's other columns travel in a single extra "header" element of the
# exploded array (null in token elements), so they are neither copied onto
# every token row nor joined back afterwards: the request rows are read and
# shuffled once.


def _header_type(df: DataFrame, cols: list[str]) -> str:
    return df.select(F.struct(*cols).alias("h")).schema["h"].dataType.simpleString()


def request_text_normalize(
    requests: DataFrame, lexicon: DataFrame, key: str = "request_id"
) -> DataFrame:
    """Replaces ``query`` and ``date`` by ``query_tokens`` and ``date_tokens``:
    the lower-cased letter and digit runs of the text, each token equal to a
    lexicon token replaced by its English value.  Null text gives null, text
    without tokens gives ``[]``.  The other columns are kept, plus
    ``has_query`` and ``has_date``."""
    carry = [c for c in requests.columns if c not in (key, "query", "date", "body")]
    header = F.struct(
        *carry, F.col("query").isNotNull().alias("has_query"), F.col("date").isNotNull().alias("has_date")
    )
    htype = requests.select(header.alias("h")).schema["h"].dataType.simpleString()

    def entry(field: int):
        return lambda x, i: F.struct(
            F.lit(field).alias("f"), i.alias("p"), x.alias("t"), F.lit(None).cast(htype).alias("h")
        )

    entries = F.concat(
        F.array(F.struct(F.lit(-1).alias("f"), F.lit(-1).alias("p"), F.lit(None).cast("string").alias("t"),
                         header.alias("h"))),
        F.coalesce(F.transform(tokens(F.col("query")), entry(0)), F.array()),
        F.coalesce(F.transform(tokens(F.col("date")), entry(1)), F.array()),
    )
    exploded = requests.select(key, F.explode(entries).alias("e"))
    lex = bounded_broadcast(lexicon.select(F.col("token").alias("_tok"), F.col("english").alias("_eng")))
    mapped = exploded.join(lex, F.col("e.t") == F.col("_tok"), "left").select(
        key,
        F.col("e.h").alias("h"),
        F.when(F.col("e.f") >= 0, F.struct("e.f", "e.p", F.coalesce("_eng", "e.t").alias("t"))).alias("e"),
    )
    grouped = mapped.groupBy(key).agg(
        F.get(F.collect_list("h"), 0).alias("h"), F.array_sort(F.collect_list("e")).alias("_entries")
    )

    def rebuild(field: int, flag: str) -> Column:
        picked = F.filter("_entries", lambda e: e["f"] == field)
        return F.when(F.col(f"h.{flag}"), F.transform(picked, lambda e: e["t"]))

    return grouped.select(
        key, *[F.col(f"h.{c}").alias(c) for c in carry],
        rebuild(0, "has_query").alias("query_tokens"),
        rebuild(1, "has_date").alias("date_tokens"),
        F.col("h.has_query").alias("has_query"), F.col("h.has_date").alias("has_date"),
    )


# ---------------------------------------------------------------- places


def place_names(airports: DataFrame) -> DataFrame:
    """Distinct city names as token sequences of 1 to 3 tokens: ``place`` (the
    tokens joined by single spaces) and ``length``."""
    tk = tokens(F.col("City"))
    return (
        airports.where(F.col("City").isNotNull())
        .select(F.array_join(tk, " ").alias("place"), F.size(tk).alias("length"))
        .where(F.col("length").between(1, 3))
        .distinct()
    )


def _mention_rows(normalized: DataFrame, airports: DataFrame, key: str) -> DataFrame:
    """One row per query token position with the place starting there (or
    null), plus one header row per request carrying its other columns."""
    carry = [c for c in normalized.columns if c != key]
    htype = _header_type(normalized, carry)
    t = F.col("query_tokens")

    def grams(x, i):
        nxt, nxt2 = F.get(t, i + 1), F.get(t, i + 2)
        return F.struct(
            i.alias("position"),
            x.alias("g1"),
            F.when(nxt.isNotNull(), F.concat_ws(" ", x, nxt)).alias("g2"),
            F.when(nxt.isNotNull() & nxt2.isNotNull(), F.concat_ws(" ", x, nxt, nxt2)).alias("g3"),
            F.lit(None).cast(htype).alias("h"),
        )

    header = F.struct(
        F.lit(-1).alias("position"), *[F.lit(None).cast("string").alias(g) for g in ("g1", "g2", "g3")],
        F.struct(*carry).alias("h"),
    )
    elements = F.concat(F.array(header), F.coalesce(F.transform(t, grams), F.array()))
    exploded = normalized.select(key, F.explode(elements).alias("g"))
    places = bounded_broadcast(place_names(airports).select("place"))
    found = exploded
    for n in (3, 2, 1):
        found = found.join(
            places.select(F.col("place").alias(f"_p{n}")), F.col(f"g.g{n}") == F.col(f"_p{n}"), "left"
        )
    place = F.coalesce("_p3", "_p2", "_p1")
    length = F.when(F.col("_p3").isNotNull(), 3).when(F.col("_p2").isNotNull(), 2).otherwise(1)
    return found.select(
        key,
        F.col("g.h").alias("h"),
        F.col("g.position").cast("int").alias("position"),
        place.alias("place"),
        F.when(place.isNotNull(), length).cast("int").alias("length"),
    )


def location_mentions(
    normalized: DataFrame, airports: DataFrame, key: str = "request_id"
) -> DataFrame:
    """Every query token position where a known place starts: ``key``,
    ``position``, ``place`` and ``length``; at each position only the longest
    place counts."""
    rows = _mention_rows(normalized, airports, key)
    return rows.where(F.col("place").isNotNull()).select(key, "position", "place", "length")


def route_extract(normalized: DataFrame, airports: DataFrame, key: str = "request_id") -> DataFrame:
    """Adds ``origin`` and ``destination``.  Each ``from``/``to`` marker takes
    the first mention starting after it and before the next marker; markers
    without one are ignored; the last ``from`` and the last ``to`` that took a
    place win."""
    carry = [c for c in normalized.columns if c != key]
    rows = _mention_rows(normalized, airports, key)
    grouped = rows.groupBy(key).agg(
        F.get(F.collect_list("h"), 0).alias("h"),
        F.array_sort(F.collect_list(
            F.when(F.col("place").isNotNull(), F.struct("position", "place"))
        )).alias("mentions"),
    )
    t = F.col("h.query_tokens")
    marks = F.filter(
        F.transform(t, lambda x, i: F.struct(i.alias("i"), x.alias("k"))),
        lambda m: m["k"].isin(*MARKERS),
    )
    ms = F.col("mentions")

    def take(m, j):
        nxt = F.coalesce(F.get(marks, j + 1)["i"], F.size(t))
        inside = F.filter(ms, lambda x: (x["position"] > m["i"]) & (x["position"] < nxt))
        return F.struct(m["k"].alias("k"), _first(inside)["place"].alias("place"))

    taken = F.transform(marks, take)

    def winner(kind: str) -> Column:
        return _last(F.filter(taken, lambda x: (x["k"] == kind) & x["place"].isNotNull()))["place"]

    return grouped.select(
        key, *[F.col(f"h.{c}").alias(c) for c in carry],
        winner("from").alias("origin"), winner("to").alias("destination"),
    )


# ---------------------------------------------------------------- dates

_D = r"([0-9]{1,2})"
_DX = r"([0-9]{1,2})(?:st|nd|rd|th)?"
_Y = r"([0-9]{4})"
_MONTH = "(" + "|".join(MONTHS) + ")"
# The four date forms, tried in this order at each token: YYYY M D;
# D M YYYY; D [of] MONTH [YYYY]; MONTH D [YYYY].  Every part is a whole token.
DATE_FORMS = (
    rf"{_Y} {_D} {_D}",
    rf"{_D} {_D} {_Y}",
    rf"{_DX}(?: of)? {_MONTH}(?: {_Y})?",
    rf"{_MONTH} {_DX}(?: {_Y})?",
)
DATE_PATTERN = r"(?<![^ ])(?:" + "|".join(DATE_FORMS) + r")(?![^ ])"
# Capture groups of DATE_PATTERN holding the day, the month and the year.
_DAY_GROUPS, _MONTH_GROUPS, _YEAR_GROUPS = (3, 4, 7, 11), (2, 5, 8, 10), (1, 6, 9, 12)


def _month_number(text: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), text).cast("int")


def _as_int(c: Column) -> Column:
    return c.try_cast("int")


def _month_of(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int")).otherwise(_month_number(c))


def date_parts_extract(normalized: DataFrame) -> DataFrame:
    """Adds ``day``, ``month`` and ``year`` from ``date_tokens``: scanning left
    to right, each match of the first fitting form is taken and scanning
    resumes after it; for each part the last match holding it wins."""
    text = F.array_join(F.col("date_tokens"), " ")
    groups = {g: F.regexp_extract_all(text, F.lit(DATE_PATTERN), F.lit(g)) for g in range(1, 13)}

    def part(idxs, to_int) -> Column:
        per_match = F.transform(
            groups[idxs[0]],
            lambda _, i: F.coalesce(*[to_int(F.nullif(F.get(groups[g], i), F.lit(""))) for g in idxs]),
        )
        return _last(F.filter(per_match, lambda x: x.isNotNull()))

    return normalized.select(
        "*",
        part(_DAY_GROUPS, _as_int).alias("day"),
        part(_MONTH_GROUPS, _month_of).alias("month"),
        part(_YEAR_GROUPS, _as_int).alias("year"),
    )


def iso_date_assemble(parts: DataFrame) -> DataFrame:
    """Adds ``travel_date``: the calendar date of ``year``, ``month`` and
    ``day``, null when a part is missing or the date does not exist."""
    text = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    ok = F.col("day").isNotNull() & F.col("month").isNotNull() & F.col("year").isNotNull()
    return parts.withColumn("travel_date", F.when(ok, F.try_to_date(text, "yyyy-MM-dd")))


# ---------------------------------------------------------------- airports


def first_airport_per_city(airports: DataFrame) -> DataFrame:
    """One airport code per place name: the smallest IATA in binary order, and
    how many airports share the place."""
    return (
        airports.where(F.col("City").isNotNull())
        .select(F.array_join(tokens(F.col("City")), " ").alias("place"), "IATA")
        .groupBy("place")
        .agg(F.min("IATA").alias("code"), F.count(F.lit(1)).alias("n_airports"))
    )
