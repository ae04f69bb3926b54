"""Travel dates read by a sequence tagger that learns from labelled texts.

Every word of a date text gets a tag: the day, the month or the year of the
date, a count and its unit ("in 3 weeks"), a distance of its own ("tomorrow"),
a day of the week, or nothing.  The examples give only the date that was meant,
not the tags, so ``learn_dates`` alternates between two steps: it finds each
example's likeliest tags among those that lead to its date, and counts which
words carry which tags and which tags follow each other.  Month names, weekdays
and words such as "demain" get their meaning this way, in any language that the
examples hold.

``tag_dates`` finds the likeliest tags of new texts with the Viterbi algorithm
and works out the date.  Reading and counting run on Spark; the learnt tables
hold one row for each word with a meaning.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.timeparts import utc_date
from fareflow.operators.translation import source_words
from fareflow.session import checkpointed

ROUNDS = 4
#: Chance of a tag given a word below which it is forgotten.
RAREST = 0.02
#: Words with a meaning that are kept at most; dates need a few hundred.
LARGEST_VOCABULARY = 50_000
#: First guess of how often a word says nothing about the date.
NOTHING_AT_FIRST = 0.25

# Tags: D day, m month as a number, Y year, C1 and C7 a count of days or weeks,
# U1 and U7 their units, N nothing; with a value each: M4 April, +1 tomorrow, W2 Tuesday.
NOTHING = "N"
#: What a complete date consists of.
COMPLETE = {"", "DM", "DMY", "+", "W", "C1U1", "C7U7"}
LONGEST = ("DMY", "+", "W", "C1U1", "C7U7")
_NUMBER = re.compile("[0-9]+")


class DateTags(NamedTuple):
    """Logarithmic chances: of each tag given a word or a kind of number, and of
    a tag's first letter after another's."""

    words: dict[str, list[tuple[str, float]]]
    follows: dict[str, float]


def sort_of(word: str) -> str:
    """What the tagger knows a word by: numbers only by their size."""
    number = _NUMBER.match(word)
    if not number:
        return word
    n = int(number[0])
    return "#4" if len(number[0]) == 4 else "#12" if 0 < n <= 12 else "#31" if 0 < n <= 31 else "#"


def _part(tag: str) -> str:
    """The part of a date that a tag stands for."""
    return tag if tag[0] in "CU" else {"m": "M", "N": ""}.get(tag[0], tag[0])


def _with(have: str, part: str) -> str | None:
    """The parts ``have`` and ``part`` together, None if they do not belong
    together.  A unit comes after its count."""
    if not part:
        return have
    if part[0] == "U" and not have:
        return None
    both = "".join(sorted([*_parts(have), part]))
    return both if part not in _parts(have) and any(set(_parts(both)) <= set(_parts(w)) for w in LONGEST) else None


def _parts(have: str) -> list[str]:
    return re.findall(r"[CU]\d|.", have)


def best_tags(options: list[list[tuple[str, float]]], follows: dict[str, float], complete: set[str]) -> list[str] | None:
    """The likeliest tags, one of each word's ``options``, whose parts are
    ``complete``; None if there are none."""
    states: dict[tuple[str, str], tuple[float, tuple | None]] = {("^", ""): (0.0, None)}
    for choices in options:
        after: dict[tuple[str, str], tuple[float, tuple | None]] = {}
        for (last, have), (score, path) in states.items():
            for tag, chance in choices:
                now = _with(have, _part(tag))
                if now is None:
                    continue
                total = score + chance + follows.get(last + tag[0], follows.get("", 0.0))
                if total > after.get((tag[0], now), (-math.inf, None))[0]:
                    after[tag[0], now] = (total, (path, tag))
        states = after
    ends = [(score + follows.get(last + "$", follows.get("", 0.0)), path) for (last, have), (score, path) in states.items() if have in complete]
    if not ends:
        return None
    path, tags = max(ends, key=lambda e: e[0])[1], []
    while path:
        path, tag = path
        tags.append(tag)
    return tags[::-1]


def next_occurrence(asked: dt.date, month: int, day: int) -> dt.date | None:
    """The first such day on or after ``asked``; None if no year has it."""
    for year in range(asked.year, asked.year + 9):
        try:
            found = dt.date(year, month, day)
        except ValueError:
            continue
        if found >= asked:
            return found
    return None


def date_of(words: list[str], tags: list[str], asked: dt.date) -> dt.date | None:
    """The day that tagged words mean when said on ``asked``."""
    value = {}
    for word, tag in zip(words, tags, strict=True):
        if tag != NOTHING:
            number = _NUMBER.match(word)
            value[_part(tag)[0]] = int(number[0]) if tag in ("D", "m", "Y", "C1", "C7") else int(tag[1:])
    try:
        if "C" in value:
            return asked + dt.timedelta(days=value["C"] * value["U"])
        if "+" in value:
            return asked + dt.timedelta(days=value["+"])
        if "W" in value:
            return asked + dt.timedelta(days=(value["W"] - asked.isoweekday() - 1) % 7 + 1)
        if "Y" in value:
            return dt.date(value["Y"], value["M"], value["D"])
        return next_occurrence(asked, value["M"], value["D"]) if "D" in value else None
    except (ValueError, OverflowError):
        return None


def possible_tags(word: str, asked: dt.date, meant: dt.date | None) -> list[str]:
    """The tags that ``word`` can have if ``meant`` is the date."""
    if meant is None:
        return [NOTHING]
    away, number = (meant - asked).days, _NUMBER.match(word)
    if number:
        n = int(number[0])
        fits = {"D": n == meant.day, "m": n == meant.month, "Y": n == meant.year, "C1": n == away, "C7": 7 * n == away}
    else:
        fits = {f"M{meant.month}": True, f"+{away}": 0 <= away <= 7, f"W{meant.isoweekday()}": 1 <= away <= 7, "U1": away >= 0, "U7": away >= 0 == away % 7}
    return [NOTHING, *(tag for tag, fit in fits.items() if fit)]


def _complete_for(asked: dt.date, meant: dt.date | None) -> set[str]:
    """Parts that must be found in a text that means ``meant``."""
    if meant is None:
        return {""}
    yearless = next_occurrence(asked, meant.month, meant.day) == meant
    return COMPLETE - {""} - (set() if yearless else {"DM"})


def learn_dates(examples: DataFrame) -> DateTags:
    """Learns from ``examples`` (asked_at, text, travel_date).  Texts with
    numbers but no date, such as 30 February, teach nothing."""
    rows = examples.where("asked_at IS NOT NULL AND text IS NOT NULL").select(
        utc_date("asked_at").alias("asked"), "travel_date", source_words(F.col("text")).alias("words")
    ).where(F.col("travel_date").isNotNull() | ~F.exists("words", lambda w: w.rlike("^[0-9]")))
    rows = checkpointed(rows)
    learnt = None
    for _ in range(ROUNDS + 1):

        def count(batches: Iterator[pa.RecordBatch], learnt=learnt) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen: dict[tuple[str, str, bool], int] = {}
                for asked, meant, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    possible = [possible_tags(w, asked, meant) for w in words]
                    if learnt is None:
                        found = [(sort_of(w), tag) for w, tags in zip(words, possible, strict=True) for tag in tags]
                    else:
                        options = [[(t, p) for t, p in learnt.words.get(sort_of(w), []) if t in tags] or [(NOTHING, 0.0)] for w, tags in zip(words, possible, strict=True)]
                        tags = best_tags(options, learnt.follows, _complete_for(asked, meant))
                        if tags is None:
                            continue
                        found = [(sort_of(w), t) for w, t in zip(words, tags, strict=True)]
                        for a, b in zip(["^", *tags], [*tags, "$"], strict=True):
                            seen[a[0] + b[0], "", True] = seen.get((a[0] + b[0], "", True), 0) + 1
                    for word, tag in found:
                        seen[word, tag, False] = seen.get((word, tag, False), 0) + 1
                keys = list(zip(*seen, strict=True)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(keys[0], pa.string()), pa.array(keys[1], pa.string()), pa.array(keys[2], pa.bool_()), pa.array(seen.values(), pa.int64())], ["word", "tag", "pair", "n"])

        counts = rows.mapInArrow(count, "word string, tag string, pair boolean, n long").groupBy("word", "tag", "pair").agg(F.sum("n").alias("n"))
        learnt = _estimated(checkpointed(counts), first=learnt is None)
    return learnt


def _estimated(counts: DataFrame, first: bool) -> DateTags:
    """Chances from counts.  Words that mostly say nothing are left out, which
    leaves the vocabulary of dates."""
    tags = counts.where("NOT pair")
    nothing = tags.where(F.col("tag") == NOTHING).select("word", F.col("n").alias("of"))
    total = nothing if first else tags.groupBy("word").agg(F.sum("n").alias("of"))
    rated = tags.join(total, "word").withColumn("share", F.col("n") / F.col("of"))
    meant = rated.where((F.col("tag") != NOTHING) & (F.col("share") >= RAREST) & (F.col("n") > 1))
    kept = meant.orderBy(F.desc("n"), "word", "tag").limit(LARGEST_VOCABULARY).collect()
    words: dict[str, list[tuple[str, float]]] = {}
    for row in kept:
        # At first a word's tags only show what its dates have in common; one in
        # twelve is in April whatever the words, so weak signs count less.
        sure = 3 if first and row.word[0] != "#" else 1
        words.setdefault(row.word, []).append((row.tag, sure * math.log(row.share)))
    for options in words.values():
        rest = NOTHING_AT_FIRST if first else max(RAREST, 1 - sum(math.exp(p) for _, p in options))
        options.append((NOTHING, math.log(rest)))
    pairs = {r.word: r.n for r in counts.where("pair").collect()}
    after: dict[str, int] = {}
    for pair, n in pairs.items():
        after[pair[0]] = after.get(pair[0], 0) + n
    follows = {pair: math.log(n / after[pair[0]]) for pair, n in pairs.items()}
    return DateTags(words, follows | ({"": math.log(1e-4)} if pairs else {}))


def tag_dates(texts: DataFrame, learnt: DateTags) -> DataFrame:
    """``texts`` (text, asked_at and any other columns) with ``travel_date``:
    the day that the text means, null without one or when it does not exist."""
    shared = texts.sparkSession.sparkContext.broadcast(learnt)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, follows = shared.value
        for batch in batches:
            dates = []
            for asked, words in zip(batch["_asked"].to_pylist(), batch["_words"].to_pylist(), strict=True):
                options = [words_known.get(sort_of(w), [(NOTHING, 0.0)]) for w in words or []]
                tags = best_tags(options, follows, COMPLETE) if asked else None
                dates.append(date_of(words, tags, asked) if tags else None)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(dates, pa.date32())], ["row", "travel_date"])

    rows = texts.select(F.struct(*[c for c in texts.columns if c != "travel_date"]).alias("row"), utc_date("asked_at").alias("_asked"), source_words(F.col("text")).alias("_words"))
    found = rows.mapInArrow(read, f"row {rows.schema['row'].dataType.simpleString()}, travel_date date")
    return found.select("row.*", "travel_date")
