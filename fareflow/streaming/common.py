"""Reading tables as streams and running streams to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.tables import TABLE_DDL


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a file stream with its explicit schema:
    every ``<name>*.parquet`` in the folder, a file or a folder of part files,
    is input, and so is whatever lands there later."""
    reader = spark.readStream.schema(TABLE_DDL[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{name}*.parquet")


def batch_sink(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], name: str | None = None
) -> StreamingQuery:
    """Starts ``stream`` with ``handle(batch, batch_id)`` run on every
    micro-batch, processing what is available now and then stopping."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()


def overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Writes one micro-batch's rows under ``batch_id=<id>`` of ``path``,
    replacing that batch's earlier output if it is replayed."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
        .save(path)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query and surfaces its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
