import math

import numpy as np
from pyspark.sql import functions as F

from fareflow.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, every):
    """All products of all usable rows, in whole numbers."""
    use = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v):
            row = (label, [math.floor(256 * float(np.float32(c))) for c in v])
            use[i] = min(use.get(i, row), row)
    out = []
    for a, (label, x) in use.items():
        if a % every:
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y)), i, own == label) for i, (own, y) in use.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            window = [(i, -n) for n, i, same in scores if not same and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(a, positive, r, i, -p, n) for r, (i, n) in enumerate(window[:10], 1)]
    return sorted(out)


def mined(spark, rows, every):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, negatives.hard_negatives(df, F.col("vec_id") % every == 0).collect()))


def test_equals_all_products(spark, monkeypatch):
    """Small lists, steps and anchor blocks, so that every limit is crossed."""
    for name, size in {"LIST_ROWS": 150, "STEP": 16, "ANCHOR_BLOCK": 20, "CLUSTER_MEMBERS": 8, "WALKERS": 3}.items():
        monkeypatch.setattr(negatives, name, size)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    x = (centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 8))) * rng.choice([0.1, 1.0, 3.0], (700, 1))
    rows = [(i, v.tolist(), int(rng.integers(0, 3) > 0), "x") for i, v in enumerate(x)]
    # Copies with other ids, among them a hot one, and ties between all of them.
    rows += [(1000 + i, rows[5][1], i % 3, None) for i in range(90)]
    assert mined(spark, rows, 10) == plain(rows, 10)


def test_odd_rows(spark):
    good = [(i, [1.0 + i % 4, float(i % 3)], i % 2, None) for i in range(30)]
    bad = [(100, None, 1, None), (101, [1.0, None], 1, None), (102, [float("nan"), 1.0], 1, None), (103, [float("inf")], 0, None),
           (104, [1.0, 1.0], None, None), (None, [1.0, 1.0], 1, None)]
    # Zero, empty, short and negative vectors take part, and a repeated row counts once.
    kept = [(40, [0.0, 0.0], 1, None), (50, [], 0, None), (60, [2.0], 1, None), (70, [-3.0, -1.0], 0, None), good[3], (7, [9.0, 9.0], 5, None)]
    assert mined(spark, good + bad + kept, 10) == plain(good + bad + kept, 10)
    assert mined(spark, bad, 1) == []
    assert mined(spark, good[:1], 1) == []
    assert mined(spark, [], 1) == []
