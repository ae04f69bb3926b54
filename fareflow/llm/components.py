"""Connected components of a graph that is itself a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node in ``edges`` (columns a, b): root is the
    smallest node that can be reached.

    Each round takes the smallest root among the neighbours and then that
    root's own root, so long chains shrink by half a round.  Rounds end when
    no root changes.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "components-edges")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "components")
    while True:
        near = (
            both.join(roots, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("root").alias("near"))
        )
        lower = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        lower = written(lower, "components")
        up = lower.select(F.col("node").alias("via"), F.col("root").alias("higher"))
        jumped = lower.join(up, F.col("root") == F.col("via")).select("node", "old", F.least("root", "higher").alias("root"))
        new = written(jumped, "components")
        roots = new.select("node", "root")
        if new.where("old != root").isEmpty():
            return roots
