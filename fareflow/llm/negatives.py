"""Hard negatives by exact search over candidate lists shared by clusters of anchors.

For each anchor the search finds its best positives, the rows of the same label
with the highest inner products, and then, for each positive, the best rows of
other labels whose score lies within given shares of the positive's.

Anchors that point the same way form a cluster.  The angle between a candidate
and the cluster's centre, less the cluster's radius, bounds the candidate's
score with every member, so the candidates are sorted by that bound once for
the whole cluster.  Each member walks down the shared list and stops when the
bound falls below the worst score that it still wants: what follows is certain
not to matter, and the result is exact.

Candidates stay where Spark reads them; anchors come to them in blocks of
bounded size, and the best rows of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.storage import written

#: Vectors are rounded down to whole multiples of 1 / UNIT, so scores are exact integers.
UNIT = 256
#: Anchors that are searched for at the same time, and sent to all tasks.
ANCHOR_BLOCK = 20_000
#: Anchors on which the clusters' centres are fitted; every anchor joins one.
CENTRE_SAMPLE = 20_000
MAX_CLUSTERS = 256
CLUSTER_MEMBERS = 64
#: Members that walk a list together.
WALKERS = 256
#: Candidates sorted into one list, and how many of them are scored in one step.
LIST_ROWS = 65_536
STEP = 1024
#: Beyond this squared length, sums of products are no longer exact.
LARGEST_SQUARE = 2.0**53

FOUND = "anchor_id bigint, positive_score bigint, vec_id bigint, score bigint"


def usable(vectors: DataFrame, vec_id: str, label: str, vector: str) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part: no null among id,
    label, vector and components, all components finite.  Components are
    rounded down to multiples of 1 / UNIT and given in these units.  Of rows
    that repeat a vec_id the one with the smallest label and vector counts."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * UNIT).cast("double"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.when(finite, whole).alias("vector"))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def directions(x: np.ndarray) -> np.ndarray:
    """``x`` with rows of length 1; zero rows stay zero."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def centres(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Directions of up to ``count`` clusters of the rows of ``x``."""
    x = directions(x)
    centre = x[:count]
    for _ in range(rounds):
        nearest = (x @ centre.T).argmax(axis=1)
        sums = np.zeros_like(centre)
        np.add.at(sums, nearest, x)
        centre = directions(sums)
    return centre


class Walkers:
    """Members of one cluster that walk its candidate lists together.

    Each search belongs to a member (``member``: its place in ``ids``) and looks
    for the best ``wanted`` rows with scores from ``low`` to ``high``, of the
    member's own label or of other labels.  ``positive`` marks the search in the
    result."""

    def __init__(self, ids, labels, vectors, member, positive, low, high, *, own_label: bool, wanted: int) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.member, self.positive, self.worst, self.high = member, positive, low.astype("f8"), high
        self.own_label, self.wanted = own_label, wanted
        self.search, self.score, self.row = np.zeros(0, int), np.zeros(0), np.zeros(0, "i8")
        self.lengths = np.linalg.norm(vectors, axis=1)
        unit = directions(vectors)
        self.centre = directions(unit.sum(axis=0, keepdims=True))[0]
        self.radius = np.arccos(np.clip(unit @ self.centre, -1, 1)).max()

    def shared_list(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of ``x`` by falling bound, and the bounds: no member scores
        more with a row than the member's own length times its bound."""
        length = np.linalg.norm(x, axis=1)
        angle = np.arccos(np.clip(x @ self.centre / np.maximum(length, 1e-300), -1, 1))
        bound = length * (np.cos(np.clip(angle - self.radius - 1e-6, 0, None)) + 1e-9)
        order = np.argsort(-bound, kind="stable")
        return order, bound[order]

    def walk(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Every search follows the shared list until nothing after it can count."""
        order, bound = self.shared_list(x)
        for start in range(0, len(order), STEP):
            going = np.flatnonzero(self.lengths[self.member] * bound[start] >= self.worst)
            if not len(going):
                return
            at = order[start : start + STEP]
            self.meet(going, ids[at], labels[at], x[at])

    def meet(self, going: np.ndarray, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Scores candidates for the searches still going and keeps the best."""
        members, own = np.unique(self.member[going], return_inverse=True)
        scores = (self.vectors[members] @ x.T)[own]
        fits = ((labels == self.labels[members][:, None]) == self.own_label) & (ids != self.ids[members][:, None])
        fits = fits[own] & (scores >= self.worst[going][:, None]) & (scores <= self.high[going][:, None])
        if len(ids) > self.wanted:
            scores = np.where(fits, scores, -np.inf)
            fits &= scores >= np.partition(scores, -self.wanted, axis=1)[:, -self.wanted, None]
        search, candidate = np.nonzero(fits)
        if not len(search):
            return
        found = np.concatenate([self.search, going[search]])
        score = np.concatenate([self.score, scores[search, candidate]])
        row = np.concatenate([self.row, ids[candidate]])
        order = np.lexsort((row, -score, found))
        found, score, row = found[order], score[order], row[order]
        place = np.arange(len(found)) - np.searchsorted(found, found)
        last = place == self.wanted - 1
        self.worst[found[last]] = score[last]
        kept = place < self.wanted
        self.search, self.score, self.row = found[kept], score[kept], row[kept]


def candidate_lists(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, vectors) of up to about LIST_ROWS rows at a time."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= LIST_ROWS:
            yield _columns(pa.Table.from_batches(waiting), width)
            waiting, rows = [], 0
    if rows:
        yield _columns(pa.Table.from_batches(waiting), width)


def _columns(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width)


def searched(candidates: DataFrame, anchors: list[tuple], width: int, *, own_label: bool, wanted: int) -> DataFrame:
    """(anchor_id, positive_score, rank, vec_id, score): the best ``wanted``
    candidates of every search in ``anchors``, a list with the arguments of one
    :class:`Walkers` for each group of members."""
    spark = candidates.sparkSession
    shared = spark.sparkContext.broadcast(anchors)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [Walkers(*a, own_label=own_label, wanted=wanted) for a in shared.value]
        for ids, labels, x in candidate_lists(batches, width):
            for group in groups:
                group.walk(ids, labels, x)
        for g in groups:
            yield pa.RecordBatch.from_arrays(
                [pa.array(g.ids[g.member[g.search]]), pa.array(g.positive[g.search]), pa.array(g.row), pa.array(g.score.astype("i8"))],
                ["anchor_id", "positive_score", "vec_id", "score"],
            )

    found = candidates.select("vec_id", "label", "vector").mapInArrow(walk, FOUND)
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)
    return written(ranked, "negatives-found")


def clustered(anchors: DataFrame, width: int) -> DataFrame:
    """``anchors`` with ``cluster`` and ``block``.  Blocks hold about
    ANCHOR_BLOCK anchors; a larger cluster is dealt over several."""
    count = anchors.count()
    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(CENTRE_SAMPLE).select("vector").toArrow()
    centre = centres(matrix(sample["vector"], width), min(MAX_CLUSTERS, math.ceil(count / CLUSTER_MEMBERS)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (matrix(batch["vector"], width) @ centre.T).argmax(axis=1) if batch.num_rows else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], [*batch.schema.names, "cluster"])

    placed = written(anchors.mapInArrow(assign, "vec_id bigint, label bigint, vector array<double>, cluster int"), "negatives-anchors")
    first, parts, taken = [0] * len(centre), [1] * len(centre), 0.0
    for row in sorted(placed.groupBy("cluster").count().collect()):
        first[row["cluster"]] = int(taken)
        parts[row["cluster"]] = math.ceil(row["count"] / ANCHOR_BLOCK)
        taken = int(taken) + parts[row["cluster"]] if parts[row["cluster"]] > 1 else taken + row["count"] / ANCHOR_BLOCK
    part = F.pmod(F.xxhash64("vec_id"), F.get(F.array(*map(F.lit, parts)), F.col("cluster")))
    return placed.withColumn("block", F.get(F.array(*map(F.lit, first)), F.col("cluster")) + part)


def hard_negatives(
    vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
    vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for the rows where ``anchors``, a condition on vec_id, holds.

    An anchor's positives are its best ``positives`` other rows of the same
    label.  For each, the first ``negatives`` rows of other labels follow whose
    score is ``lowest`` to ``highest`` percent of the positive's.  A score is
    the inner product of the vectors in whole multiples of 1 / UNIT; ties go to
    the smaller vec_id.  :func:`usable` says which rows take part.  Shorter
    vectors count as if they ended in zeros; components beyond about ten
    million raise ValueError, because their products are not exact.
    """
    rows = written(usable(vectors, vec_id, label, vector), "negatives-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    width, largest = rows.agg(F.max(F.size("vector")), F.max(square)).head()
    if (largest or 0) >= LARGEST_SQUARE:
        raise ValueError("vectors are too long for exact scores")
    placed = clustered(rows.where(anchors), width or 0) if width else rows.withColumns({"cluster": F.lit(0), "block": F.lit(0)}).limit(0)
    result = None
    for (block,) in sorted(placed.select("block").distinct().collect()):
        found = _mined(rows, placed.where(F.col("block") == block), width, positives, negatives, lowest, highest)
        result = found if result is None else result.unionByName(found)
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return result if result is not None else rows.sparkSession.createDataFrame([], columns)


def _mined(rows: DataFrame, anchors: DataFrame, width: int, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    """:func:`hard_negatives` of one block of anchors."""
    table = anchors.sort("cluster", "vec_id").toArrow()
    ids, labels, x = _columns(table, width)
    cluster = table["cluster"].to_numpy()
    cuts = sorted({0, len(ids), *np.flatnonzero(np.diff(cluster)) + 1})
    groups = [slice(i, min(i + WALKERS, b)) for a, b in zip(cuts, cuts[1:]) for i in range(a, b, WALKERS)]

    def everyone(g: slice) -> tuple:
        n = g.stop - g.start
        return ids[g], labels[g], x[g], np.arange(n), np.zeros(n, "i8"), np.full(n, -np.inf), np.full(n, np.inf)

    near = searched(rows, [everyone(g) for g in groups], width, own_label=True, wanted=positives)
    scores = near.select("anchor_id", "score").distinct().toArrow()
    place = {int(i): k for k, i in enumerate(ids)}
    member = np.array([place[i] for i in scores["anchor_id"].to_pylist()], int)
    score = scores["score"].to_numpy()
    low, high = -(-lowest * score // 100), highest * score // 100
    order = np.argsort(member, kind="stable")
    order = order[low[order] <= high[order]]

    def windows(g: slice) -> tuple:
        own = order[np.searchsorted(member[order], g.start) : np.searchsorted(member[order], g.stop)]
        return ids[g], labels[g], x[g], member[own] - g.start, score[own], low[own], high[own]

    far = searched(rows, [windows(g) for g in groups], width, own_label=False, wanted=negatives)
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
