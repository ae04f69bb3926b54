"""Approximate nearest neighbours with NN-descent and greedy graph search.

Equal vectors are one node of the graph.  Random-projection trees give every
node first neighbours from its leaves.  Each round of NN-descent then joins
nodes with their neighbours' neighbours: every node receives the vectors of
the nodes linked to it and introduces them to each other.  A query walks the
finished graph greedily, always expanding the best nodes it has not expanded.

Vectors keep the precision they come in and are compared in double precision,
so that the order within a group of near copies is right as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fareflow.llm.storage import map_texts, written

#: Neighbours kept for each node.
NEIGHBOURS = 32
TREES = 8
#: Nodes in a leaf, all of which are compared with each other.
LEAF = 2048
#: Vectors on which the trees' thresholds are fitted.
TREE_SAMPLE = 20_000
ROUNDS = 2
#: Best nodes a query keeps, and how many of them it expands at a time.
BEAM = 160
EXPANDED = 32
#: Queries that search at the same time; their vectors are sent to all tasks.
QUERY_BLOCK = 10_000
#: Members of a node's neighbourhood that are compared in one matrix.
MEETING = 512

LISTS = "node bigint, ids array<bigint>, scores array<double>"


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector array<double>) of the rows that can take part: not null,
    not empty or zero, all components finite."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def smallest_ids(rows: DataFrame, n: int) -> DataFrame:
    """(vector, ids): the ``n`` smallest vec_ids of each distinct vector.  Rows
    of a vector are first reduced in 64 parts, so copies do not pile up."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(64))
    key = F.xxhash64("vector")
    first = Window.partitionBy("key", "vector", "part").orderBy("vec_id")
    rows = rows.distinct().withColumns({"part": part, "key": key})
    rows = rows.withColumn("at", F.row_number().over(first)).where(F.col("at") <= n)
    rows = rows.groupBy("key", "vector").agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, n).alias("ids"))
    return rows.select(F.element_at("ids", 1).alias("node"), "vector", "ids")


def packed(x: np.ndarray, single: bool) -> list[bytes]:
    """The rows of ``x`` as binary values: a byte for the size of a component,
    then the components, in single precision where that loses nothing."""
    return [(b"\4" if single else b"\10") + v.tobytes() for v in x.astype("<f4" if single else "<f8")]


def matrix(values: list[bytes]) -> np.ndarray:
    """Equally long packed vectors as the rows of a matrix."""
    kind = f"<f{values[0][0]}" if values else "<f8"
    return np.frombuffer(b"".join([v[1:] for v in values]), kind).reshape(len(values), -1).astype("f8")


def closeness(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minus the squared distance of every row of ``x`` to every row of ``y``."""
    return 2 * (x @ y.T) - (x * x).sum(axis=1)[:, None] - (y * y).sum(axis=1)


def best(ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores of distinct ids, highest first."""
    order = np.lexsort((ids, -scores))
    _, first = np.unique(ids[order], return_index=True)
    order = order[np.sort(first)][:n]
    return ids[order], scores[order]


def introductions(ids: np.ndarray, vectors: np.ndarray, worst: np.ndarray, n: int) -> Iterator[tuple]:
    """Compares all members with each other, MEETING at a time, and yields for
    each the ids and scores of up to ``n`` others better than its worst."""
    for i in range(0, len(ids), MEETING):
        own, x = ids[i : i + MEETING], vectors[i : i + MEETING]
        scores = closeness(x, x)
        scores[own[:, None] == own[None, :]] = -np.inf
        kept = min(n, len(own) - 1)
        if kept < 1:
            continue
        top = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
        values = np.take_along_axis(scores, top, axis=1)
        for node, others, value, low in zip(own, own[top], values, worst[i : i + MEETING], strict=True):
            better = value > low
            if better.any():
                yield node, others[better], value[better]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    node, ids, scores = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))], ["node", "ids", "scores"])


def merged(lists: DataFrame, n: int) -> DataFrame:
    """One list for each node: the best ``n`` of all its lists."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, ids, scores in zip(*batch.columns, strict=True):
                rows.append((node.as_py(), *best(ids.values.to_numpy(), scores.values.to_numpy(), n)))
            yield _batch(rows)

    joined = lists.groupBy("node").agg(F.flatten(F.collect_list(F.struct("ids", "scores"))["ids"]).alias("ids"), F.flatten(F.collect_list(F.struct("ids", "scores"))["scores"]).alias("scores"))
    return joined.mapInArrow(merge, LISTS)


def leaf_numbers(x: np.ndarray, directions: np.ndarray, limits: list[np.ndarray]) -> np.ndarray:
    """The leaf of each vector after as many splits as there are ``limits``."""
    leaf = np.zeros(len(x), "i8")
    for direction, limit in zip(directions, limits, strict=False):
        leaf = leaf * 2 + (x @ direction > limit[leaf])
    return leaf


def grown_trees(nodes: DataFrame, count: int) -> list[tuple[np.ndarray, list[np.ndarray]]]:
    """(directions, thresholds of each level) of every tree.  The first levels
    split at the medians of a sample; where its leaves get too small for that,
    the medians come from all vectors."""
    sample = matrix([bytes(r["v"]) for r in nodes.orderBy(F.xxhash64("node")).limit(TREE_SAMPLE).select("v").collect()]) if count else np.zeros((0, 1))
    depth = max(0, math.ceil(math.log2(max(1, count) / LEAF)))
    fitted = min(depth, int(math.log2(max(1, len(sample) / 16))))
    rng = np.random.default_rng(7)
    trees = []
    for _ in range(TREES if depth else 1):
        directions = rng.normal(size=(depth, sample.shape[1]))
        leaf, limits = np.zeros(len(sample), int), []
        for direction in directions[:fitted]:
            at = sample @ direction
            limits.append(np.array([np.median(at[leaf == k]) if (leaf == k).any() else 0.0 for k in range(1 << len(limits))]))
            leaf = leaf * 2 + (at > limits[-1][leaf])
        trees.append((directions, limits))
    for level in range(fitted, depth):

        def project(batches: Iterator[pa.RecordBatch], level=level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column(0).to_pylist())
                for tree, (directions, limits) in enumerate(trees):
                    at = x @ directions[level]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), tree)), pa.array(leaf_numbers(x, directions, limits)), pa.array(at)], ["tree", "leaf", "at"])

        places = nodes.select("v").mapInArrow(project, "tree bigint, leaf bigint, at double")
        medians = places.groupBy("tree", "leaf").agg(F.percentile_approx("at", 0.5, 100).alias("median")).collect()
        for _, limits in trees:
            limits.append(np.zeros(1 << level))
        for row in medians:
            trees[row["tree"]][1][level][row["leaf"]] = row["median"]
    return trees


def first_lists(nodes: DataFrame, count: int) -> DataFrame:
    """Neighbours of every node within its leaf of each random-projection tree."""
    shared = nodes.sparkSession.sparkContext.broadcast(grown_trees(nodes, count))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1).to_pylist())
            for tree, (directions, limits) in enumerate(shared.value):
                key = leaf_numbers(x, directions, limits) * len(shared.value) + tree
                yield pa.RecordBatch.from_arrays([pa.array(key), batch.column(0), batch.column(1)], ["leaf", "node", "v"])

    def compare(table: pa.Table) -> pa.Table:
        ids, x, rows = table["node"].to_numpy(), matrix(table["v"].to_pylist()), []
        for i in range(0, len(ids), MEETING):
            scores = closeness(x[i : i + MEETING], x)
            scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
            kept = min(NEIGHBOURS, len(ids) - 1)
            top = np.argpartition(-scores, kept - 1, axis=1)[:, :kept] if kept else np.empty((len(scores), 0), int)
            rows += list(zip(ids[i : i + MEETING], ids[top], np.take_along_axis(scores, top, axis=1), strict=True))
        return pa.Table.from_batches([_batch(rows)])

    dealt = nodes.select("node", "v").mapInArrow(leaves, "leaf bigint, node bigint, v binary")
    return merged(dealt.groupBy("leaf").applyInArrow(compare, LISTS), NEIGHBOURS)


def neighbourhoods(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, members array<struct<id, worst, v>>): all nodes that ``node``
    lists or that list it, with their vectors and lowest scores."""
    edges = graph.select("node", F.explode("ids").alias("id"))
    both = edges.union(edges.select("id", "node")).distinct()
    known = nodes.select(F.col("node").alias("id"), "v").join(graph.select(F.col("node").alias("id"), F.coalesce(F.array_min("scores"), F.lit(float("-inf")).cast("double")).alias("worst")), "id")
    return both.join(known, "id").groupBy("node").agg(F.collect_list(F.struct("id", "worst", "v")).alias("members"))


def descended(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """``graph`` after one round of introductions among neighbours."""

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for members in batch.column(0):
                m = members.values
                rows += introductions(m.field("id").to_numpy(), matrix(m.field("v").to_pylist()), m.field("worst").to_numpy(), 8)
                if len(rows) > 20_000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

    new = map_texts(neighbourhoods(graph, nodes).select("members"), introduce, LISTS)
    return merged(graph.union(new), NEIGHBOURS)


def build_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(node, members): every node with all nodes linked to it.  ``nodes`` has
    the columns node and v (packed vector)."""
    graph = written(first_lists(nodes, nodes.count()), "neighbour-lists")
    for _ in range(rounds):
        graph = written(descended(graph, nodes), "neighbour-lists")
    return written(neighbourhoods(graph, nodes), "neighbour-graph")


def _leading(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids and all whose scores differ from the last of them by
    no more than rounding can."""
    return ids[scores >= scores[:n][-1] - 1e-13 * abs(scores[0])] if len(ids) else ids


def search(graph: DataFrame, queries: list[tuple[int, bytes]], n: int) -> list[tuple[int, np.ndarray]]:
    """(query node, the nodes found, best first) for each of ``queries`` (start
    node, vector): at most QUERY_BLOCK, whose state stays on the driver."""
    context = graph.sparkSession.sparkContext
    x = matrix([v for _, v in queries])
    x[:, -1] = 0
    found = [(np.array([node]), np.array([-np.inf])) for node, _ in queries]
    done: list[set[int]] = [set() for _ in queries]
    vectors = context.broadcast(x)
    while True:
        asked: dict[int, list[int]] = {}
        for q, (ids, _) in enumerate(found):
            for node in [i for i in ids.tolist() if i not in done[q]][:EXPANDED]:
                done[q].add(node)
                asked.setdefault(node, []).append(q)
        if not asked:
            return [(node, _leading(ids[ids != node], scores[ids != node], n)) for (node, _), (ids, scores) in zip(queries, found, strict=True)]
        lowest = np.array([s[-1] if len(s) == BEAM else -np.inf for _, s in found])
        frontier = context.broadcast((asked, lowest))

        def expand(batches: Iterator[pa.RecordBatch], frontier=frontier) -> Iterator[pa.RecordBatch]:
            asked, lowest = frontier.value
            gathered: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for node, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    if node not in asked:
                        continue
                    ids, who = members.values.field("id").to_numpy(), asked[node]
                    scores = vectors.value[who] @ matrix(members.values.field("v").to_pylist()).T
                    for q, row in zip(who, scores, strict=True):
                        better = row > lowest[q]
                        if better.any():
                            before = gathered.get(q, (ids[:0], row[:0]))
                            gathered[q] = best(np.concatenate([before[0], ids[better]]), np.concatenate([before[1], row[better]]), BEAM)
            yield _batch([(q, *lists) for q, lists in gathered.items()])

        for row in map_texts(graph, expand, LISTS).toArrow().to_batches():
            for q, ids, scores in zip(row.column(0).to_pylist(), row.column(1), row.column(2), strict=True):
                own = found[q]
                ids, scores = ids.values.to_numpy(), scores.values.to_numpy()
                other = ids != queries[q][0]
                found[q] = best(np.concatenate([own[0], ids[other]]), np.concatenate([own[1], scores[other]]), BEAM)
        frontier.unpersist()


def nearest(vectors: DataFrame, queries: Column, k: int, *, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows found nearest to each row
    where ``queries`` (a condition on vec_id) holds, without the row itself.

    The score is the inner product in double precision; ties go to the smaller
    vec_id.  Copies of a vector are found together, and only the k + 1 smallest
    ids among them can appear.  Rows that repeat a vec_id and vector count
    once.  Vectors of different lengths must not be mixed.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vec_id, vector)
    largest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).head()[0] or 1.0
    classes = written(smallest_ids(rows, k + 1), "vector-classes")

    single = isinstance(vectors.schema[vector].dataType.elementType, FloatType) and largest < 1e70

    def lengthened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more component gives all nodes the same length, so that the
        # largest inner product is also the nearest node.
        for batch in batches:
            x = np.array([v.values.to_numpy() for v in batch.column(1)]).reshape(len(batch), -1)
            rest = np.sqrt(np.maximum(0.0, largest - (x * x).sum(axis=1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed(np.column_stack([x, rest]), single), pa.binary())], ["node", "v"])

    nodes = written(classes.select("node", "vector").mapInArrow(lengthened, "node bigint, v binary"), "vector-nodes")
    graph = build_graph(nodes)

    asked = written(rows.where(queries).distinct().withColumn("key", F.xxhash64("vector")).join(classes.withColumn("key", F.xxhash64("vector")).select("key", F.col("vector").alias("same"), "node"), "key").where("vector = same").select("vec_id", "node", "vector"), "queries")
    wanted = asked.select("node").distinct()
    blocks = max(1, math.ceil(wanted.count() / QUERY_BLOCK))
    found = None
    for block in range(blocks):
        part = nodes.join(wanted, "node").where(F.pmod(F.xxhash64("node"), F.lit(blocks)) == block)
        starts = [(row["node"], bytes(row["v"])) for row in part.select("node", "v").collect()]
        if starts:
            hits = [(int(q), int(i)) for q, ids in search(graph, starts, 2 * k) for i in [q, *ids.tolist()]]
            hits = written(spark.createDataFrame(hits, "start bigint, node bigint"), "hits")
            found = hits if found is None else found.union(hits)
    if found is None:
        found = spark.createDataFrame([], "start bigint, node bigint")
    product = F.aggregate(F.zip_with("vector", "other", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = (
        found.join(classes.select("node", F.col("vector").alias("other"), "ids"), "node").drop("node")
        .join(asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("start"), "vector"), "start")
        .select("query_id", F.explode("ids").alias("vec_id"), product.alias("score")).where("vec_id != query_id")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
