"""Token-id files compressed with a static range asymmetric numeral system.

One frequency table, counted over all documents, is shared by every file.  A
file is a series of independent blocks of whole documents in ascending doc_id
order.  Inside a block the ids are dealt over many interleaved coder lanes, so
NumPy encodes and decodes a whole row of lanes at once.  The index lists for
every block its place, its first token (a checkpoint) and its checksum, so any
block can be decoded on its own and in parallel.

Block layout: document count (u4), then for each document its id (i8), a flag
for a null id (u1) and its token count (u4); final coder states (u8 for each
lane); coder words (u4).  All numbers are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.storage import file_system, map_texts, written
from fareflow.llm.tokenizing import BATCH, encoder
from fareflow.session import run_folder

LANES = 1024
#: Frequencies add up to this power of two.
SCALE_BITS = 20
#: A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)

INDEX = "path string, part int, block int, first bigint, tokens bigint, offset bigint, size bigint, checksum bigint"


def frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to add up to 2**SCALE_BITS; what occurs keeps at least 1."""
    total = 1 << SCALE_BITS
    if not counts.any():
        return np.zeros(len(counts), "u8")
    scaled = np.where(counts > 0, np.maximum(1, counts * (total / counts.sum())), 0).astype("i8")
    spare = total - int(scaled.sum())
    order = np.argsort(-scaled, kind="stable")
    for i in order:
        change = spare if spare > 0 else max(spare, -(int(scaled[i]) // 2))
        scaled[i] += change
        spare -= change
        if not spare:
            break
    return scaled.astype("u8")


class Coder:
    """Encodes and decodes arrays of ids under one frequency table."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq
        self.start = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype("u8")
        self.symbol = np.repeat(np.arange(len(freq), dtype="u4"), freq.astype("i8"))
        self.bits = np.uint64(SCALE_BITS)
        self.mask = np.uint64((1 << SCALE_BITS) - 1)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final states of the lanes and the words to read, in reading order."""
        states, words = np.full(LANES, LOW), []
        freq, start = self.freq[ids], self.start[ids]
        for row in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            f, s = freq[row : row + LANES], start[row : row + LANES]
            x = states[: len(f)]
            full = x >= (f << np.uint64(63 - SCALE_BITS))
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> WORD, x)
            turns = x // f
            states[: len(f)] = (turns << self.bits) + (x - turns * f) + s
        return states, np.concatenate(words[::-1]) if words else np.empty(0, "<u4")

    def decode(self, states: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        ids, at, states = np.empty(n, "<u4"), 0, states.copy()
        for row in range(0, n, LANES):
            x = states[: min(LANES, n - row)]
            slot = x & self.mask
            found = self.symbol[slot]
            ids[row : row + len(x)] = found
            x = self.freq[found] * (x >> self.bits) + slot - self.start[found]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << WORD) | words[at : at + len(low)]
            at += len(low)
            states[: len(x)] = x
        if at != len(words) or (states != LOW).any():
            raise ValueError("a token block does not decode to its end")
        return ids


def pack_block(docs: list[tuple[int | None, bytes]], coder: Coder) -> bytes:
    states, words = coder.encode(np.frombuffer(b"".join(ids for _, ids in docs), "<u4"))
    head = [
        np.array([len(docs)], "<u4"), np.array([d or 0 for d, _ in docs], "<i8"),
        np.array([d is None for d, _ in docs], "u1"), np.array([len(ids) // 4 for _, ids in docs], "<u4"),
    ]
    return b"".join(x.tobytes() for x in [*head, states.astype("<u8"), words])


def unpack_block(raw: bytes, coder: Coder) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of each document in a block."""
    n = int(np.frombuffer(raw, "<u4", 1)[0])
    at = 4 + 8 * n
    doc_ids, missing = np.frombuffer(raw, "<i8", n, 4), np.frombuffer(raw, "u1", n, at)
    sizes = np.frombuffer(raw, "<u4", n, at + n).astype("i8")
    at += 5 * n
    states = np.frombuffer(raw, "<u8", LANES, at)
    ids = coder.decode(states, np.frombuffer(raw, "<u4", -1, at + 8 * LANES), int(sizes.sum()))
    cut = np.cumsum(sizes)
    for i in range(n):
        yield None if missing[i] else int(doc_ids[i]), ids[cut[i] - sizes[i] : cut[i]]


def halves(ids: bytes) -> bytes:
    """32-bit ids with all low halves before all high ones, which are mostly
    zero, so that tables and shuffles of ids compress to half the size."""
    return np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes()


def joined(planes) -> np.ndarray:
    """The ids that ``halves`` took apart."""
    low, high = np.frombuffer(planes, "<u2").reshape(2, -1)
    return low | high.astype("<u4") << np.uint32(16)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id bigint, ids binary): ids of each whole text and ``end_id``, in
    the form of ``halves``.  Null texts count as empty."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, len(batch) * BATCH // max(1, batch.nbytes))
            for i in range(0, len(batch), rows):
                part = batch.slice(i, rows)
                ids = encoder(tokenizer).encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([halves(x + end) for x in ids], pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return map_texts(rows, encode, "doc_id bigint, ids binary")


def _counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, "i8")
        for batch in batches:
            ids = [joined(i.as_buffer()) for i in batch.column(0)]
            part = np.bincount(np.concatenate(ids)) if ids else np.zeros(1, "i8")
            total = np.pad(total, (0, max(0, len(part) - len(total))))
            total[: len(part)] += part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Writes ``tokens`` (see ``tokenized``) in ascending doc_id order, nulls first,
    under ``folder`` and returns the index of blocks.

    A repeated task writes files of its own; the index names only those of
    tasks that succeeded.
    """
    table = frequencies(_counts(tokens))
    fs, root = file_system(folder)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/frequencies.u4") as out:
        out.write(table.astype("<u4").tobytes())
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder)
        part, coder = TaskContext.get().partitionId(), Coder(shared.value)
        path, rows, first, offset = f"{root}/part-{part:06d}-{uuid4().hex}.ids", [], 0, 0
        pending: list[tuple[int | None, bytes]] = []
        size = 0
        out = None

        def flush() -> None:
            nonlocal first, offset, pending, size
            raw = pack_block(pending, coder)
            out.write(raw)
            rows.append({"path": path, "part": part, "block": len(rows), "first": first, "tokens": size, "offset": offset, "size": len(raw), "checksum": zlib.crc32(raw)})
            first, offset, pending, size = first + size, offset + len(raw), [], 0

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                out = out or fs.open_output_stream(path)
                pending.append((doc, joined(ids.as_buffer()).tobytes()))
                size += len(pending[-1][1]) // 4
                if size >= BLOCK_TOKENS:
                    flush()
        if pending:
            flush()
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"path": pa.string(), "part": pa.int32(), "block": pa.int32()}
    schema = pa.schema([(n, kinds.get(n, pa.int64())) for n in (c.split()[0] for c in INDEX.split(", "))])
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("ids"))
    return written(ordered.mapInArrow(write, INDEX), "token-index")


def read_files(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids binary) of every document in the files that
    ``index`` lists, blocks decoded in parallel; start counts the ids of all
    documents before it.  A wrong checksum is an error."""
    spark = index.sparkSession
    parts = index.groupBy("part").agg(F.sum("tokens").alias("n")).orderBy("part").collect()
    starts = spark.sparkContext.broadcast(dict(zip((p.part for p in parts), accumulate((p.n for p in parts), initial=0), strict=False)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder)
        with fs.open_input_stream(f"{root}/frequencies.u4") as source:
            coder = Coder(np.frombuffer(source.read(), "<u4").astype("u8"))
        for batch in batches:
            for block in batch.to_pylist():
                with fs.open_input_file(block["path"]) as source:
                    raw = source.read_at(block["size"], block["offset"])
                if zlib.crc32(raw) != block["checksum"]:
                    raise ValueError(f"wrong checksum: {block['path']}, block {block['block']}")
                at, rows = starts.value[block["part"]] + block["first"], ([], [], [])
                for doc, ids in unpack_block(raw, coder):
                    for column, value in zip(rows, (doc, at, ids.tobytes()), strict=True):
                        column.append(value)
                    at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.binary())], ["doc_id", "start", "ids"])

    blocks = index.repartition(max(1, len(parts)))
    return blocks.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def store_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Tokenizes ``docs``, writes the files and reads them back (see
    ``read_files``); ``folder`` is by default a new one in the work folder."""
    folder = folder or run_folder(docs.sparkSession, "token-files")
    tokens = written(tokenized(docs, tokenizer, end_id), "tokens")
    return read_files(write_files(tokens, folder), folder)
