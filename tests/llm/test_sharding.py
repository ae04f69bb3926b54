import zlib

import numpy as np

from fareflow.llm import sharding


def test_places_are_gapless_and_shards_nearly_equal(spark):
    rows = [(i, "é" * (i % 90), "x") for i in range(2000)] + [(5000, None, None), (None, "a", None), (7, "é" * 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    out = sharding.sharded(docs, 5).toPandas()
    assert len(out) == len(rows)
    assert sorted(zip(out["size"], out.text_crc32, strict=True)) == sorted((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t, _ in rows)
    for _, part in out.groupby("shard"):
        assert sorted(part.place) == list(range(len(part)))
    loads = out.groupby("shard")["size"].sum()
    assert len(loads) == 5 and loads.max() < 1.01 * loads.min()
    assert sharding.sharded(docs.limit(0), 5).count() == 0


def test_rebalancing_moves_few_slots_and_keeps_old_versions(spark, scratch_dir):
    sizes = np.random.default_rng(1).integers(50, 150, 4000)
    first = sharding.balanced(sizes, 10)
    grown = sharding.rebalanced(first, sizes, 11)
    assert set(grown[grown != first]) == {10} and (grown != first).mean() < 0.12
    loads = np.bincount(grown, sizes)
    assert loads.max() < 1.02 * loads.mean() and loads.min() > 0.98 * loads.mean()
    shrunk = sharding.rebalanced(grown, sizes, 9)
    assert shrunk.max() == 8 and (shrunk[grown < 9] == grown[grown < 9]).mean() > 0.9
    for version, shards in enumerate((first, grown), 1):
        sharding.save_map(spark, shards, f"{scratch_dir}/map", version)
    load = lambda *v: [r.shard for r in sharding.load_map(spark, f"{scratch_dir}/map", *v).orderBy("virtual_slot").collect()]
    assert load() == grown.tolist() and load(1) == first.tolist()
