"""Stored tickets: JSON Lines in a fixed number of buckets of request keys.

A ticket folder holds every request answered so far.  Requests are dealt over
buckets by a hash of their key and sorted by key inside, so the number of
folders does not grow with the requests.  Writing a request replaces all its
earlier tickets, also when it has none any more: a mark without a ticket
records that it was answered.  The marks also form a small table of their own
(``kind=requests``), which tells a request's landing time without reading
tickets.  Null fields are written as JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fareflow.schemas import ONE_STOP_COLUMNS
from fareflow.session import checkpointed
from fareflow.sources.landing import TIMESTAMP_FORMAT

# A folder keeps the number of buckets it was first written with.
BUCKETS = 64

TICKET_COLUMNS = ["escale", *ONE_STOP_COLUMNS]
STORED_DDL = (
    "request_key STRING, landed_at TIMESTAMP, is_ticket BOOLEAN, "
    + ", ".join(f"{c} STRING" for c in TICKET_COLUMNS)
    + ", kind STRING, bucket INT"
)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_DDL).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def _stored_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return _stored(spark, path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return None


def _landed_at(df: DataFrame) -> Column:
    return F.col("landed_at") if "landed_at" in df.columns else F.lit(None).cast("timestamp").alias("landed_at")


def replace_requests(requests: DataFrame, tickets: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Stores ``tickets`` (``request_key``, the ticket columns and, if known,
    ``landed_at``) under ``path`` as the whole answer to ``requests``
    (``request_key``, ``landed_at`` if known).  Requests stored before and not
    named now keep their tickets; only buckets with a named request are
    rewritten."""
    bucket = F.pmod(F.xxhash64("request_key"), F.lit(buckets)).cast("int").alias("bucket")
    answered = requests.select("request_key", _landed_at(requests)).distinct()
    marks = answered.select(
        "*", F.lit(False).alias("is_ticket"), *[F.lit(None).cast("string").alias(c) for c in TICKET_COLUMNS],
        F.explode(F.array(F.lit("requests"), F.lit("tickets"))).alias("kind"), bucket,
    )
    rows = marks.unionByName(tickets.select(
        "request_key", _landed_at(tickets), F.lit(True).alias("is_ticket"), *TICKET_COLUMNS,
        F.lit("tickets").alias("kind"), bucket,
    ))
    stored = _stored_if_any(requests.sparkSession, path)
    if stored is not None:
        # At most one row for each bucket.
        touched = F.broadcast(answered.select(bucket).distinct())
        kept = stored.join(touched, "bucket", "left_semi").join(answered, "request_key", "left_anti")
        # Checkpointed, because the folders it comes from are about to be replaced.
        rows = rows.unionByName(checkpointed(kept))
    (
        rows.hint("rebalance", "kind", "bucket")
        .sortWithinPartitions("kind", "bucket", "request_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy("kind", "bucket")
        .json(path)
    )


def stored_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Every ticket stored under ``path``: ``request_key, landed_at`` and the
    ticket columns."""
    return _stored(spark, path).where("kind = 'tickets' AND is_ticket").select(
        "request_key", "landed_at", *TICKET_COLUMNS
    )


def stored_tickets_if_any(spark: SparkSession, path: str) -> DataFrame:
    """:func:`stored_tickets`, without rows while no request is answered yet."""
    if _stored_if_any(spark, path) is not None:
        return stored_tickets(spark, path)
    return spark.createDataFrame([], STORED_DDL).select("request_key", "landed_at", *TICKET_COLUMNS)


def stored_requests(spark: SparkSession, path: str) -> DataFrame | None:
    """``request_key, landed_at`` of every request answered under ``path``, or
    None when nothing is stored there."""
    stored = _stored_if_any(spark, path)
    return None if stored is None else stored.where("kind = 'requests'").select("request_key", "landed_at")
