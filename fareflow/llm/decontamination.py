"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all benchmark items form one automaton.  Training
texts stream through it word by word; the automaton always knows the longest
item passage that ends at the current word, so one pass finds every window
that a text shares with a benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.storage import map_texts, written

WINDOW = 10
#: Words of benchmark items in one broadcast automaton (some 100 MB at most).
AUTOMATON_WORDS = 200_000

#: Characters of words, for Spark's patterns: letters, digits and all beyond ASCII.
LETTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_SEPARATED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 ``text``: runs of digits, letters and non-ASCII
    characters, with A-Z in lower case."""
    return text.translate(_SEPARATED).split()


class PassageAutomaton:
    """Suffix automaton of several word sequences, marked with their windows.

    A window is any ``window`` consecutive words of an item, or the whole item
    where it is shorter.  ``marks[state]`` lists the windows ending wherever
    the state is reached, as (length, item ids), longest first.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        own: dict[int, dict[int, set[str]]] = {}
        for item, words in items:
            size = min(window, len(words))
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    own.setdefault(at, {}).setdefault(size, set()).add(item)
        self.marks: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            mine = sorted(((n, frozenset(ids)) for n, ids in own.get(state, {}).items()), key=lambda m: -m[0])
            self.marks[state] = (*mine, *self.marks[self.link[state]])

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _redirect(self, state: int, word: bytes, target: int) -> int:
        """The state for ``target`` cut to what ``state`` can reach by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._redirect(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._redirect(last, word, self.next[last][word])
        return new

    def passages(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges (end exclusive) covered by windows, and the items
        that those windows belong to."""
        follow, link, length, marks = self.next, self.link, self.length, self.marks
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            target = follow[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = follow[state].get(word)
            if target is None:
                continue
            state = target
            matched += 1
            for size, ids in marks[state]:
                if size <= matched:
                    start = i + 1 - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
                    items |= ids
        return spans, items


def _automata(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[PassageAutomaton]:
    """Automata of at most about AUTOMATON_WORDS words that together hold all items."""
    items = items.select(F.col(item_id).cast("string").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text") / 2)).head()[0] or 0
    blocks = max(1, math.ceil(total / AUTOMATON_WORDS))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toLocalIterator()
        yield PassageAutomaton([(r.id or "", words_of(r.text.encode())) for r in rows], window)


def benchmark_passages(
    docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Every row of ``docs`` with a column ``passages`` added:
    ``struct<n_words, spans array<struct<start, end>>, items array<string>>``,
    spans in words, end exclusive, merged where they touch.

    Null and empty texts have no words; items without words match nothing;
    repeated rows stay repeated.  A column of ``docs`` already called
    ``passages`` is replaced.  Benchmarks larger than one automaton are matched
    block by block.
    """
    return _with_passages(docs.drop("passages"), items, text, item_id, item_text, window).select("row.*", "passages")


def _with_passages(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str, window: int) -> DataFrame:
    """(row, passages) with each row of ``docs`` as a struct."""
    schema = "passages struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
    kept = docs.select(
        F.struct("*").alias("row"),
        F.expr(f"cast(null as {schema.split(' ', 1)[1]})").alias("passages"),
    )
    first = True
    for automaton in _automata(items, item_id, item_text, window):
        kept = _matched(kept if first else written(kept, "decontamination"), text, automaton)
        first = False
    return kept


def _matched(docs: DataFrame, text: str, automaton: PassageAutomaton) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            texts = batch.column(0).field(text).cast(pa.binary())
            for value, before in zip(texts, batch.column(1), strict=True):
                words = words_of(value.as_py() or b"")
                spans, ids = shared.value.passages(words)
                if before.is_valid:
                    earlier = before.as_py()
                    ids |= set(earlier["items"])
                    spans = merged(spans + [(s["start"], s["end"]) for s in earlier["spans"]])
                found.append(
                    {"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(ids)}
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, batch.schema.field(1).type)], schema=batch.schema
            )

    return map_texts(docs, match, docs.schema)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` (word numbers, end exclusive)
    and what stands between them."""
    pieces = F.regexp_extract_all(text, F.lit(f"[^{LETTERS}]*[{LETTERS}]+"), F.lit(0))

    def kept(piece: Column, i: Column) -> Column:
        inside = F.exists(spans, lambda s: (s["start"] <= i) & (i < s["end"]))
        begins = F.exists(spans, lambda s: s["start"] == i)
        return F.when(~inside, piece).when(begins, F.regexp_extract(piece, f"^[^{LETTERS}]*", 0)).otherwise("")

    return F.concat(F.array_join(F.transform(pieces, kept), ""), F.regexp_extract(text, f"[^{LETTERS}]*\\z", 0))


def decontaminated(
    docs: DataFrame, items: DataFrame, *, text: str = "text", max_coverage: float = 0.5, window: int = WINDOW
) -> DataFrame:
    """``docs`` with benchmark passages of ``window`` words or more (or whole
    shorter items) cut from ``text``.  Texts of which more than
    ``max_coverage`` consists of such passages are left out whole.  All other
    rows and columns stay as they are."""
    found = _with_passages(docs, items, text, "item_id", "text", window)
    value = F.col("row")[text]
    hit = F.aggregate("passages.spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])

    kept = found.where(hit <= F.lit(max_coverage) * F.col("passages.n_words"))
    shared = F.size("passages.spans") > 0
    changed = F.when(shared, without_spans(value, F.col("passages.spans"))).otherwise(value)
    return kept.select(*[changed.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
