"""Near-duplicate texts by SimHash and a byte-position index.

A text's fingerprint holds, for each of 64 bits, whether most of its shingle
hashes have that bit set.  Two fingerprints that differ in at most d bits
differ in at most d of their eight bytes, so at least 8 - d positional bytes
are equal.  Posting lists of single positional bytes would each hold 1/256 of
all fingerprints; the index therefore has a list for every set of 8 - d
positions with their byte values.  A pair meets in such a list exactly when
its tally of shared positional bytes reaches the guaranteed minimum, and is
then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fareflow.llm.components import connected_components
from fareflow.llm.storage import map_texts, written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of UTF-8 ``text``: A-Z in lower case, words split
    at ASCII white space, shingles joined by spaces and counted as often as
    they occur.  A text of fewer words is one shingle; without words it is 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :], strict=False)]
    hashes = hashes or [xxh64_intdigest(joined, SEED)]
    bits = np.unpackbits(np.array(hashes, ">u8").view("u1").reshape(-1, 8), axis=1)
    most = bits.sum(axis=0, dtype="i4") * 2 > len(hashes)
    return int.from_bytes(np.packbits(most).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint bigint) of every row; null texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, compute, f"doc_id {kind}, fingerprint bigint")


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever ``prints`` (distinct) connects by steps of
    at most ``max_bits`` bits.  Each member is compared with those not yet
    reached, so a dense group costs little more than its size."""
    links, left = [], prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count((left ^ at).view("u8")) <= max_bits
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found]
                queue += list(found)
                left = left[~near]
    return links


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct values of column ``fingerprint`` that
    join all fingerprints connected by steps of at most ``max_bits`` bits."""
    positions = list(combinations(range(8), 8 - max_bits))
    masks = [sum(0xFF << 8 * p for p in chosen) for chosen in positions]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).cast("short").alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bytes")) for i, m in enumerate(signed)))
    lists = (
        prints.select("fingerprint").distinct()
        .select("fingerprint", F.explode(keys).alias("key"))
        .groupBy("key.positions", "key.bytes").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for members in batch.column(0) for x in spanning_links(members.values.to_numpy(), max_bits)]
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return map_texts(lists, verify, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts link where their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links.  Equal
    fingerprints form one node, however many rows share them.  Texts without
    words have fingerprint 0 and link like others.  Null ids are kept and count
    only where a group has no other id.
    """
    prints = written(fingerprints(docs, doc_id, text, shingle_words), "simhash")
    rooted = _rooted(prints, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = written(rooted.join(smallest, "root").select("fingerprint", "component_id"), "simhash-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, smallest, root): the smallest doc_id of each fingerprint,
    and one fingerprint that stands for its group."""
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "simhash-nodes")
    roots = connected_components(links(nodes, max_bits))
    return nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )


def one_of_each_group(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, with all its columns:
    the one with the smallest doc_id, null ids last, then the one whose text has
    the smallest hash.  Rows of different groups stay even where they share an
    id or have none."""
    key = F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("hash"))
    prints = written(fingerprints(docs.select(key.alias("key"), F.col(text).alias("text")), "key", "text", options.get("shingle_words", SHINGLE_WORDS)), "simhash")
    groups = _rooted(prints, options.get("max_bits", MAX_BITS)).select("fingerprint", "root")
    chosen = prints.withColumnRenamed("doc_id", "key").join(groups, "fingerprint").groupBy("root").agg(F.min("key").alias("_kept"))
    chosen = written(chosen.select("_kept"), "simhash-kept")
    kept = docs.withColumn("_key", key).join(chosen, F.col("_key").eqNullSafe(F.col("_kept")), "left_semi")
    repeated = prints.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_repeated"))
    again = written(repeated.join(chosen, F.col("_repeated").eqNullSafe(F.col("_kept")), "left_semi"), "simhash-repeated")
    if again.isEmpty():
        return kept.drop("_key")
    # Whole rows that occur several times; only these are compared by key.
    same = F.col("_key").eqNullSafe(F.col("_repeated"))
    once = kept.join(again, same, "left_semi").dropDuplicates(["_key"])
    return kept.join(again, same, "left_anti").unionByName(once).drop("_key")
