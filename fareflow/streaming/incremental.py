"""Incremental tickets: each newly landed offer file becomes tickets under its
request key.

Every micro-batch records the file versions it saw (valid or quarantined)
and the tickets of its valid versions, both under its batch id.  The current
tickets of a request are those of its file's latest version (latest landing,
ties by content), so a re-landed or late file replaces or loses to the other
versions whatever the order of arrival, and a replayed batch rewrites the
same partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.plans.gold import TICKET_FILE_COLUMNS, landed_tickets
from fareflow.sources import landing
from fareflow.streaming.common import batch_sink, overwrite_batch

VERSION_KEYS = ("landed_at", "content_sha")

VERSIONS_DDL = (
    "file_name STRING, landed_at TIMESTAMP, content STRING, content_sha STRING, "
    "n_offers INT, invalid_reason STRING, batch_id BIGINT"
)
TICKETS_DDL = (
    ", ".join(f"{c} STRING" for c in TICKET_FILE_COLUMNS)
    + ", landed_at TIMESTAMP, content_sha STRING, batch_id BIGINT"
)


def _versions_path(output: str) -> str:
    return f"{output}/versions"


def _tickets_path(output: str) -> str:
    return f"{output}/tickets"


def _quarantine_path(output: str) -> str:
    return f"{output}/quarantine"


def process_landed_files(files: DataFrame, airlines: DataFrame, airports: DataFrame,
                         output: str, batch_id: int) -> None:
    """One micro-batch: records its file versions, quarantines invalid files
    and writes the tickets of valid ones."""
    versions = landing.file_check(landing.latest_file_versions(files)).withColumn(
        "content_sha", F.sha2(F.col("content"), 256)
    )
    versions = versions.persist()
    overwrite_batch(
        versions.select("file_name", "landed_at", "content", "content_sha", "n_offers", "invalid_reason"),
        _versions_path(output), batch_id,
    )
    overwrite_batch(
        versions.where(F.col("invalid_reason").isNotNull()).select("file_name", "landed_at", "invalid_reason"),
        _quarantine_path(output), batch_id, fmt="json",
    )
    docs = landing.file_offer_documents(versions, carry=("content_sha",))
    tickets = landed_tickets(docs, airlines, airports, extra_keys=VERSION_KEYS)
    overwrite_batch(tickets, _tickets_path(output), batch_id)
    versions.unpersist()


def incremental_tickets(files_stream: DataFrame, airlines: DataFrame, airports: DataFrame,
                        output: str, checkpoint: str) -> StreamingQuery:
    """Starts the transform over a stream of landed files
    (``file_name, landed_at, content``); see :func:`current_tickets`."""
    return batch_sink(
        files_stream, checkpoint,
        lambda batch, batch_id: process_landed_files(batch, airlines, airports, output, batch_id),
    )


def completed_files(spark: SparkSession, output: str) -> DataFrame:
    """The winning version of every file seen so far, with ``batch_id`` of the
    first batch that processed it; valid ones count as completed."""
    versions = spark.read.schema(VERSIONS_DDL).parquet(_versions_path(output))
    # Narrow columns only: each file's latest landing and the distinct contents it had then.
    seen = versions.groupBy("file_name", "landed_at", "content_sha").agg(
        F.min(F.struct("batch_id", "n_offers", "invalid_reason")).alias("v")
    )
    newest = seen.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    latest = seen.join(newest, ["file_name", "landed_at"], "left_semi").select(
        "file_name", "landed_at", "content_sha", "v.batch_id", "v.n_offers", "v.invalid_reason"
    )
    tied = latest.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if tied.isEmpty():
        return latest
    # Texts are read only to order versions that landed at the same time.
    lost = versions.join(tied, ["file_name", "landed_at"], "left_semi").groupBy("file_name", "landed_at").agg(
        F.max_by("content_sha", "content").alias("greatest")
    )
    return latest.join(lost, ["file_name", "landed_at"], "left").where(
        F.col("greatest").isNull() | (F.col("greatest") == F.col("content_sha"))
    ).drop("greatest")


def current_tickets(spark: SparkSession, output: str) -> DataFrame:
    """Tickets of each file's winning version, as ``request_key, escale`` and
    the 13 one-stop columns."""
    winners = completed_files(spark, output).where(F.col("invalid_reason").isNull()).select(
        F.col("file_name").alias("request_key"), *VERSION_KEYS, "batch_id"
    )
    tickets = spark.read.schema(TICKETS_DDL).parquet(_tickets_path(output))
    return tickets.join(winners, ["request_key", *VERSION_KEYS, "batch_id"]).select(*TICKET_FILE_COLUMNS)
