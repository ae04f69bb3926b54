"""Tables and binary files in the cluster's shared work folder."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fareflow.session import run_folder

BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows in an Arrow batch of whole texts.
TEXT_ROWS = 1000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read again: later
    steps survive lost executors and do not repeat the work behind it."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path inside it, for code in tasks."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1).replace("file:/", "/", 1).replace("///", "/", 1))


def give_back_memory() -> None:
    """Returns what Arrow and the C library keep for later use to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_texts(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow(task, schema)`` for rows that hold whole texts.

    The JVM and the worker each hold a batch several times over, so the
    session's batch size is lowered to TEXT_ROWS where it is larger.  Workers
    live on from stage to stage; they give memory that they no longer need back
    to the system after each batch.
    """
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS_CONF)) <= TEXT_ROWS:
        conf.set(BATCH_ROWS_CONF, str(TEXT_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in task(batches):
            yield batch
            del batch
            give_back_memory()
        give_back_memory()

    return rows.mapInArrow(run, schema)
