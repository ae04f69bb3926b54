"""SHA-256 of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.storage import map_texts


def joined_digests(rows: DataFrame, group: str, order: str, piece: str) -> DataFrame:
    """(group, sha256): the digest of each group's pieces in order, with nothing
    between them; null pieces count as empty.  Pieces are hashed as they pass,
    so a group may be longer than a task's memory."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, sums = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if digest is None or key != current:
                    if digest is not None:
                        keys.append(current)
                        sums.append(digest.hexdigest())
                    current, digest = key, hashlib.sha256()
                digest.update(text.as_buffer() or b"")
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.types[0]), pa.array(sums, pa.string())], [group, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.types[0]), pa.array([digest.hexdigest()])], [group, "sha256"])

    kind = rows.schema[group].dataType.simpleString()
    dealt = rows.repartition(group).sortWithinPartitions(group, order)
    return map_texts(dealt.select(group, F.coalesce(F.col(piece).cast("binary"), F.lit(b"")).alias("piece")), hashed, f"`{group}` {kind}, sha256 string")
