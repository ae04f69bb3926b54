"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Largest dimension, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh temporary folder, which is then registered as the
    checkpoint folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="fareflow-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` write under the shared work folder when
    the context has no checkpoint folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, cutting
    its lineage (reliable, unlike a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` to be joined by shuffling and sorting both sides.  Spark takes
    exploded rows for as small as the rows they come from, and would otherwise
    collect millions of them on the driver to broadcast them."""
    return df.hint("merge")


@contextmanager
def open_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Inside, a task that writes to up to ``folders`` partition folders keeps a
    file open in each, instead of sorting its rows by folder first."""
    before = spark.conf.get(WRITERS_CONF)
    spark.conf.set(WRITERS_CONF, str(folders))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_CONF, before)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows``
    rows; a larger side is returned as is, so the planner shuffles it instead."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
