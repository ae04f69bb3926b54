"""Sharding over fixed virtual slots.

Records are hashed into thousands of virtual slots that never change.  A
versioned map says which shard holds which slot; rebalancing moves slots, not
records, and writes a new version of the map.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.storage import written
from fareflow.session import run_folder

SLOTS = 8192
MAP = "version int, virtual_slot int, shard int"


def balanced(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for every slot: the largest slots first, each to the shard that
    is smallest so far."""
    heap, out = [(0, s) for s in range(shards)], np.zeros(len(sizes), int)
    for slot in np.argsort(-sizes, kind="stable"):
        load, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (load + int(sizes[slot]), shard))
    return out


def rebalanced(current: np.ndarray, sizes: np.ndarray, shards: int, tolerance: float = 0.01) -> np.ndarray:
    """``current`` with slots moved from the largest to the smallest shard until
    all are within ``tolerance`` of the mean or no move helps.  Shards from
    ``shards`` on are emptied; new ones start empty."""
    out = current.copy()
    gone = np.flatnonzero(out >= shards)
    loads = np.bincount(out[out < shards], sizes[out < shards], minlength=shards)
    for slot in gone[np.argsort(-sizes[gone], kind="stable")]:
        out[slot] = int(loads.argmin())
        loads[out[slot]] += sizes[slot]
    while True:
        high, low = int(loads.argmax()), int(loads.argmin())
        gap = loads[high] - loads[low]
        mine = np.flatnonzero((out == high) & (sizes > 0) & (sizes < gap))
        if loads[high] <= (1 + tolerance) * loads.mean() and loads[low] >= (1 - tolerance) * loads.mean() or not len(mine):
            return out
        slot = mine[np.abs(sizes[mine] - gap / 2).argmin()]
        out[slot] = low
        loads[high] -= sizes[slot]
        loads[low] += sizes[slot]


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of every row: size is the UTF-8
    bytes of the text plus 8; a null text has no bytes and checksum 0."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """Bytes in every virtual slot; one number for each, however many rows."""
    sizes = np.zeros(slots, "i8")
    for row in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect():
        sizes[row["virtual_slot"]] = row["bytes"]
    return sizes


def save_map(spark, shards: np.ndarray, folder: str, version: int) -> None:
    """Adds ``shards`` to the map in ``folder`` as ``version``; versions written
    before stay readable."""
    rows = [(version, slot, int(shard)) for slot, shard in enumerate(shards)]
    spark.createDataFrame(rows, MAP).coalesce(1).write.mode("append").parquet(folder)


def load_map(spark, folder: str, version: int | None = None) -> DataFrame:
    """(virtual_slot, shard) of ``version``, by default the latest."""
    table = spark.read.schema(MAP).parquet(folder)
    version = table.agg(F.max("version")).head()[0] if version is None else version
    return table.where(F.col("version") == version).select("virtual_slot", "shard")


def sharded(docs: DataFrame, shards: int, folder: str | None = None) -> DataFrame:
    """Every row's record with its shard and its place there, gapless from 0.

    The slot map is stored as version 1 in ``folder``, by default a new one.
    Rows that are equal in doc_id and text share a slot.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "slot-map")
    rows = written(records(docs), "records")
    save_map(spark, balanced(slot_sizes(rows), shards), folder, 1)
    return placed(rows, load_map(spark, folder))


def placed(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``rows`` (see ``records``) with ``shard`` and ``place``.

    Rows are numbered inside their virtual slot; the slots of a shard follow
    each other.  The map has one row for each slot, so it is broadcast.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("shard").orderBy("virtual_slot")
    sizes = rows.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    starts = slot_map.join(sizes, "virtual_slot").select("virtual_slot", "shard", (F.sum("n").over(order) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return (
        rows.withColumn("inside", inside).join(F.broadcast(starts), "virtual_slot")
        .withColumn("place", (F.col("before") + F.col("inside")).cast("long"))
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", "place")
    )
