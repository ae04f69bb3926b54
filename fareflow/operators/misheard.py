"""Naming the place that was meant by a misheard name.

``learn_hearing`` learns from pairs of said and heard names how often each
letter is taken for which other, or not heard at all.  Which letters of a pair
belong together isn't known, so expectation and maximisation spread every pair
over all its alignments in proportion to their likelihood so far.

``meant_places`` finds the likeliest place for a heard name.  All places form a
tree of their letters, and the search always goes on from the beginning that is
likeliest so far, so most places are never compared with the name at all.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import BROADCAST_MAX_ROWS, checkpointed

ROUNDS = 5
#: Chances before anything is learnt: a letter heard right, one not heard, and one heard that wasn't said.
RIGHT, SILENT, ADDED = 0.6, 0.1, 0.01
#: Sightings spread over all letters that a letter was never taken for.
UNSEEN = 1.0

#: Chance of hearing the second letter for the first; "" is silence.
Hearing = dict[tuple[str, str], float]


class Chances(dict):
    """Chances by pair of letters, with a default for pairs never seen."""

    def __init__(self, learnt: Hearing, letters: int):
        super().__init__(learnt)
        self.letters = max(2, letters)

    def __reduce__(self):
        return Chances, (dict(self), self.letters)

    def __missing__(self, pair: tuple[str, str]) -> float:
        said, heard = pair
        if not said:
            return ADDED / self.letters
        rare = self.get((said, "\0"))
        if rare is not None:
            return rare
        return RIGHT if said == heard else SILENT if not heard else (1 - RIGHT - SILENT) / self.letters


def alignments(said: str, heard: str, chances: Chances) -> dict[tuple[str, str], float]:
    """How often each pair of letters belongs together in one pair of names,
    over all alignments, each as likely as ``chances`` make it."""
    m, n = len(said), len(heard)
    forward = [[0.0] * (n + 1) for _ in range(m + 1)]
    backward = [[0.0] * (n + 1) for _ in range(m + 1)]
    forward[0][0] = backward[m][n] = 1.0
    for i in range(m + 1):
        for j in range(n + 1):
            if i and j:
                forward[i][j] += forward[i - 1][j - 1] * chances[said[i - 1], heard[j - 1]]
            if i:
                forward[i][j] += forward[i - 1][j] * chances[said[i - 1], ""]
            if j:
                forward[i][j] += forward[i][j - 1] * chances["", heard[j - 1]]
    found: dict[tuple[str, str], float] = defaultdict(float)
    whole = forward[m][n]
    for i in range(m, -1, -1):
        for j in range(n, -1, -1):
            for di, dj in ((1, 1), (1, 0), (0, 1)):
                if i + di <= m and j + dj <= n:
                    pair = (said[i] if di else "", heard[j] if dj else "")
                    step = chances[pair] * backward[i + di][j + dj]
                    backward[i][j] += step
                    if whole:
                        found[pair] += forward[i][j] * step / whole
    return found


def learn_hearing(pairs: DataFrame) -> Chances:
    """Learns from ``pairs`` (said, heard); rows without one of them teach
    nothing.  What is learnt has a row for each pair of letters."""
    names = checkpointed(pairs.where("said != '' AND heard != ''").groupBy("said", "heard").agg(F.count(F.lit(1)).alias("n")))
    letters = names.select(F.explode(F.split("said", "")).alias("c")).distinct().count()
    chances = Chances({}, letters)
    for _ in range(ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], chances=chances) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total: dict[tuple[str, str], float] = defaultdict(float)
                for said, heard, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    for pair, times in alignments(said, heard, chances).items():
                        total[pair] += n * times
                a, b = zip(*total, strict=True) if total else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(total.values(), pa.float64())], ["a", "b", "n"])

        rows = names.mapInArrow(expect, "a string, b string, n double").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
        of: dict[str, float] = defaultdict(float)
        for row in rows:
            of[row.a] += row.n
        learnt = {(r.a, r.b): (r.n + UNSEEN / letters) / (of[r.a] + UNSEEN) for r in rows if r.a}
        spoken = sum(n for a, n in of.items() if a)
        learnt |= {("", r.b): (r.n + ADDED) / (spoken + 1) for r in rows if not r.a}
        learnt |= {(a, "\0"): UNSEEN / letters / (n + UNSEEN) for a, n in of.items() if a}
        chances = Chances(learnt, letters)
    return chances


def letter_tree(places: list[str]) -> dict:
    """Places as nested letters; the key "" holds the place that ends there."""
    root: dict = {}
    for place in places:
        node = root
        for letter in place:
            node = node.setdefault(letter, {})
        node[""] = place
    return root


def likeliest(tree: dict, heard: str, chances: Chances) -> str | None:
    """The place from which ``heard`` is likeliest to come by its best
    alignment; of equally likely ones the lowest in order."""
    prices: dict[tuple[str, str], float] = {}

    def price(said: str, letter: str) -> float:
        pair = (said, letter)
        if pair not in prices:
            prices[pair] = -math.log(chances[pair])
        return prices[pair]

    said_letters = {a for a, _ in chances if a}
    rest = [0.0]
    for letter in reversed(heard):
        # No way of hearing this letter is cheaper, whatever was said.
        rest.append(rest[-1] + min([price(a, letter) for a in said_letters | {letter}] + [price("", letter)]))
    rest.reverse()
    order, done, best = count(), set(), None
    heap: list[tuple[float, int, dict | str, int]] = [(rest[0], next(order), tree, 0)]
    while heap and (best is None or heap[0][0] <= best[0] + 1e-9):
        total, _, node, i = heapq.heappop(heap)
        if isinstance(node, str):
            best = (total, node) if best is None else (best[0], min(best[1], node))
            continue
        if (id(node), i) in done:
            continue
        done.add((id(node), i))
        so_far = total - rest[i]
        if i < len(heard):
            heapq.heappush(heap, (so_far + price("", heard[i]) + rest[i + 1], next(order), node, i + 1))
        for letter, child in node.items():
            if not letter:
                if i == len(heard):
                    heapq.heappush(heap, (so_far, next(order), child, i))
                continue
            heapq.heappush(heap, (so_far + price(letter, "") + rest[i], next(order), child, i))
            if i < len(heard):
                heapq.heappush(heap, (so_far + price(letter, heard[i]) + rest[i + 1], next(order), child, i + 1))
    return best[1] if best else None


def meant_places(heard: DataFrame, places: DataFrame, chances: Chances) -> DataFrame:
    """``heard`` (heard and any other columns) with ``suggestion``, the
    likeliest of ``places`` (place); null for a null name or without places.

    Each distinct name is looked up once.  The places travel to all tasks; more
    than BROADCAST_MAX_ROWS of them raise ValueError."""
    names = [r.place for r in places.where("place != ''").distinct().limit(BROADCAST_MAX_ROWS + 1).collect()]
    if len(names) > BROADCAST_MAX_ROWS:
        raise ValueError("too many places for one letter tree")
    shared = heard.sparkSession.sparkContext.broadcast((names, chances))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chances = shared.value
        tree = letter_tree(names)
        for batch in batches:
            found = [likeliest(tree, name, chances) for name in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["name", "suggestion"])

    distinct = heard.select("heard").where("heard IS NOT NULL").distinct()
    found = distinct.mapInArrow(look_up, "name string, suggestion string")
    return heard.drop("suggestion").join(found, F.col("heard") == F.col("name"), "left").drop("name")
