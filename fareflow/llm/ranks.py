"""Gapless positions within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.storage import written

PIECES = 256


def numbered(rows: DataFrame, group: str, order: list[str], name: str, pieces: int = PIECES) -> DataFrame:
    """``rows`` with a position from 0 in column ``name``, gapless within each
    value of ``group``.

    Every group is dealt into ``pieces`` pieces by the hash of ``order``; rows
    are numbered inside their piece and moved by the size of the pieces before
    it, so no task holds a whole group.  ``rows`` is read twice and must give
    the same rows both times.
    """
    piece: Column = F.pmod(F.xxhash64(*order), F.lit(pieces)).cast("int")
    dealt = rows.withColumn("_piece", piece)
    sizes = dealt.groupBy(group, "_piece").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_piece")) - F.col("_n")
    offsets = sizes.select(F.col(group).alias("_group"), F.col("_piece").alias("_of"), before.alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order)) - 1
    return (
        dealt.withColumn("_inside", inside)
        .join(offsets, (F.col(group) == F.col("_group")) & (F.col("_piece") == F.col("_of")))
        .withColumn(name, (F.col("_before") + F.col("_inside")).cast("long"))
        .drop("_piece", "_inside", "_group", "_of", "_before")
    )


def in_order(rows: DataFrame, group: str, order: list[Column | str], name: str = "position") -> DataFrame:
    """``rows``, written in the order of ``group`` and then ``order`` (nulls
    first), with their position in the whole table in column ``name``: from 0,
    gapless, so that a group is a run of positions.

    Spark deals the rows by ranges of ``group`` and the first of ``order``, so a
    large group is sorted by many tasks."""
    sort = [F.col(c) if isinstance(c, str) else c for c in (group, *order)]
    dealt = rows.repartitionByRange(*sort[:2]).sortWithinPartitions(*sort)
    stored = written(dealt.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    # The upper bits of _at number the part, the lower 33 the row within it.
    part = F.shiftright("_at", 33)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    return (
        stored.join(F.broadcast(sizes.select("_part", before.alias("_before"))), part == F.col("_part"))
        .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_at", "_part", "_before")
    )
