import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import neighbours


def exact(ids, x, queries, k):
    out = {}
    for q in queries:
        scores = x.astype("f8") @ x[ids == q][0].astype("f8")
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r["rank"]
    return out


@pytest.mark.parametrize("sample", [20_000, 32])
def test_recall_against_all_products(spark, monkeypatch, sample):
    """Also where the sample is too small to fit all levels of the trees."""
    monkeypatch.setattr(neighbours, "LEAF", 200)
    monkeypatch.setattr(neighbours, "TREE_SAMPLE", sample)
    rng = np.random.default_rng(0)
    x = (rng.normal(size=(60, 16))[rng.integers(0, 60, 3000)] + 0.7 * rng.normal(size=(3000, 16))).astype("f4")
    ids = np.arange(3000)
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x, strict=True)], "vec_id long, embedding array<float>")
    near = found(neighbours.nearest(df, F.col("vec_id") % 20 == 0, 10))
    best = exact(ids, x, ids[::20], 10)
    assert near.keys() == best.keys()
    shared = sum(len({i for i, _ in near[q]} & {i for i, _ in best[q]}) for q in best)
    assert shared >= 0.95 * 10 * len(best), shared / (10 * len(best))


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0], 0) for i in range(100, 160)] + [(0, [1.0, 0.0], 0), (20, [0.0, 3.0], 0), (3, [0.0, 3.0], 0), (3, [0.0, 3.0], 0)]
    bad = [(40, None, 0), (60, [0.0, 0.0], 0), (80, [float("nan"), 1.0], 0), (1, [None, 1.0], 0), (2, [float("inf"), 1.0], 0), (4, [], 0), (None, [1.0, 1.0], 0)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, node int")
    near = found(neighbours.nearest(df, F.col("vec_id") % 20 == 0, 5))
    ids, x = np.array([r[0] for r in rows[:-1]]), np.array([r[1] for r in rows[:-1]])
    assert near == exact(ids, x, [0, 20, 100, 120, 140], 5)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert found(neighbours.nearest(df, F.lit(True), 20)) == {0: [(1, 2.0)], 1: [(0, 2.0)]}
    assert neighbours.nearest(df.limit(1), F.lit(True), 20).count() == 0
    assert neighbours.nearest(df.limit(0), F.lit(True), 20).count() == 0


@pytest.mark.parametrize("noise", [1e-3, 1e-5])
def test_order_within_a_large_group_of_near_copies(spark, noise):
    rng = np.random.default_rng(1)
    x = rng.normal(size=64) / 8 + noise * rng.normal(size=(1000, 64))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype("f4")
    ids = np.arange(1000)
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x, strict=True)], "vec_id long, embedding array<float>")
    near = found(neighbours.nearest(df, F.col("vec_id") % 20 == 0, 20))
    best = exact(ids, x, ids[::20], 20)
    shared = sum(len({i for i, _ in near[q]} & {i for i, _ in best[q]}) for q in best)
    assert shared >= 0.95 * 20 * len(best), shared / (20 * len(best))
