"""Packing of token pieces into sequences of a fixed length.

Only the histogram of piece lengths matters for how they fit together, and it
has at most ``capacity`` bars however large the corpus is.  Its configuration
linear program (how often to use which mix of lengths) is solved by
multiplicative weights: each round prices the lengths, a knapsack dynamic
program finds the most valuable sequence at these prices, and lengths that it
serves become cheaper.  Whole multiples of the configurations are then used,
and what is left over is packed best-fit.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.ranks import numbered
from fareflow.llm.storage import map_texts, written
from fareflow.llm.tokenizing import encoder

CAPACITY = 2048
ROUNDS = 400
STEP = 0.1

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def best_sequence(prices: np.ndarray, capacity: int) -> Counter[int]:
    """The lengths (with repeats) of greatest total price that fit in
    ``capacity``; ``prices[n]`` is the price of length n, 0 if there is none."""
    lengths = np.flatnonzero(prices)
    worth, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        fits = lengths[: np.searchsorted(lengths, room, "right")]
        if len(fits):
            values = worth[room - fits] + prices[fits]
            best = int(values.argmax())
            if values[best] > worth[room]:
                worth[room], last[room] = values[best], fits[best]
    chosen, room = Counter(), capacity
    while room:
        if last[room]:
            chosen[int(last[room])] += 1
            room -= int(last[room])
        else:
            room -= 1
    return chosen


def configurations(counts: np.ndarray, capacity: int, rounds: int = ROUNDS, step: float = STEP) -> Counter[tuple]:
    """Nearly optimal fractional use of sequence configurations that covers
    ``counts[n]`` pieces of each length n; values add up to 1."""
    prices = np.where(counts > 0, np.arange(len(counts)) / capacity / np.maximum(counts, 1), 0.0)
    used: Counter[tuple] = Counter()
    for _ in range(rounds):
        chosen = best_sequence(prices, capacity)
        used[tuple(sorted(chosen.items(), reverse=True))] += 1
        served = np.zeros(len(counts))
        for n, k in chosen.items():
            served[n] = k / counts[n]
        prices *= np.exp(-step * served / served.max())
        prices /= prices.max()
    return Counter({c: k / rounds for c, k in used.items()})


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, tuple]]:
    """(times, ((length, number), ...)) of the sequences that hold exactly
    ``counts[n]`` pieces of each length n.  As long as the histogram, not the
    corpus."""
    left, out = counts.astype("i8").copy(), []
    if not left.any():
        return out

    def use(mix: tuple, times: int) -> None:
        if times:
            out.append((times, mix))
            for n, k in mix:
                left[n] -= times * k

    least = float(np.arange(len(counts)) @ counts) / capacity
    for mix, share in configurations(counts, capacity).most_common():
        use(mix, min(int(share * least), *(int(left[n]) // k for n, k in mix)))
    while left.any():
        mix, room, spare = Counter(), capacity, left.copy()
        while (fits := np.flatnonzero(spare[: room + 1])).size:
            n = int(fits[-1])
            k = min(room // n, int(spare[n]))
            mix[n] += k
            room -= k * n
            spare[n] -= k
        use(tuple(mix.items()), min(int(left[n]) // k for n, k in mix.items()))
    return out


def places(sequences: list[tuple[int, tuple]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, arrays (first rank, pieces a sequence, first sequence,
    first offset): the piece of rank r belongs to the last entry that begins at
    or before r."""
    table: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    sequence = 0
    for times, mix in sequences:
        offset = 0
        for n, k in mix:
            table.setdefault(n, []).append((ranks[n], k, sequence, offset))
            ranks[n] += times * k
            offset += n * k
        sequence += times
    return {n: tuple(np.array(x) for x in zip(*rows, strict=True)) for n, rows in table.items()}


def pieces(docs: DataFrame, tokenizer: str, end_id: int, *, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut only where
    longer than ``capacity``.  Null texts count as empty."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = [c.split()[0] for c in PIECES.split(", ")]
        for batch in batches:
            for i in range(0, len(batch), 256):
                part, rows = batch.slice(i, 256), []
                for doc, ids in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(part.column(1).to_pylist()), strict=True):
                    ids += end
                    for k in range(0, len(ids), 4 * capacity):
                        piece = ids[k : k + 4 * capacity]
                        rows.append((doc, k // 4 // capacity, k // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_texts(rows, cut, PIECES)


def packed(docs: DataFrame, tokenizer: str, end_id: int, *, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of ``docs`` with its sequence_id and offset there.

    No sequence holds more than ``capacity`` tokens, and each is filled from
    offset 0 without gaps.  Which of several pieces of equal length takes which
    place is decided by doc_id and piece.
    """
    cut = written(pieces(docs, tokenizer, end_id, capacity=capacity), "pieces")
    counts = np.zeros(capacity + 1)
    for row in cut.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = docs.sparkSession.sparkContext.broadcast(places(plan(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.empty(len(batch), "i8"), np.empty(len(batch), "i8")
            for n in np.unique(lengths):
                here = lengths == n
                first, each, base, start = table.value[int(n)]
                at = np.searchsorted(first, ranks[here], "right") - 1
                inside = ranks[here] - first[at]
                sequence[here] = base[at] + inside // each[at]
                offset[here] = start[at] + inside % each[at] * n
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = numbered(cut, "length", ["doc_id", "piece", "ids_crc32"], "rank")
    return map_texts(ranked.select(*cut.columns, "rank"), place, f"{PIECES}, sequence_id bigint, offset bigint")
