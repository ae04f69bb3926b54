"""Streaming monitors of the landing zone, job messages and requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions import jsontext as J
from fareflow.functions.keys import ns_to_timestamp
from fareflow.functions.timeparts import seconds_between, truncate_micros, utc_hour
from fareflow.operators import intake, search
from fareflow.sources.landing import TIMESTAMP_FORMAT
from fareflow.streaming.common import batch_sink, overwrite_batch

HOUR_MICROS = 3_600_000_000
TEN_MINUTES_MICROS = 600_000_000
SIX_HOURS_MICROS = 6 * HOUR_MICROS
DAY_MICROS = 24 * HOUR_MICROS


# ------------------------------------------------------------ landing volume


def landing_volume_windows(files_stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Files, valid files and offers landed per UTC hour, plus the distinct
    file names of each hour.  Each micro-batch writes its hourly partial
    counts and its distinct (hour, file name) pairs under its batch id, so
    rows are counted once however late they land."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            utc_hour(F.col("landed_at")).alias("window_start"),
            "file_name",
            J.object_array_size(F.col("content")).alias("n"),
        ).persist()
        partial = rows.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("files"),
            F.count("n").alias("valid_files"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("offers"),
        )
        overwrite_batch(partial, f"{output}/counts", batch_id)
        overwrite_batch(rows.select("window_start", "file_name").distinct(), f"{output}/keys", batch_id)
        rows.unpersist()

    return batch_sink(files_stream, checkpoint, handle)


def landing_volume_result(spark: SparkSession, output: str) -> DataFrame:
    counts = spark.read.schema(
        "window_start TIMESTAMP, files BIGINT, valid_files BIGINT, offers BIGINT, batch_id BIGINT"
    ).parquet(f"{output}/counts").groupBy("window_start").agg(
        F.sum("files").alias("files"), F.sum("valid_files").alias("valid_files"), F.sum("offers").alias("offers")
    )
    keys = spark.read.schema("window_start TIMESTAMP, file_name STRING, batch_id BIGINT").parquet(
        f"{output}/keys"
    ).groupBy("window_start").agg(F.count_distinct("file_name").alias("distinct_keys"))
    return counts.join(keys, "window_start", "left").select(
        "window_start",
        F.col("files").cast("bigint").alias("files"),
        F.col("valid_files").cast("bigint").alias("valid_files"),
        F.col("offers").cast("bigint").alias("offers"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
    )


# ------------------------------------------------------------ request outcomes


def request_reject_windows(requests_stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Distinct requests per ten-minute window and intake outcome.  The
    stream keeps every request id seen (a retry however late counts once)
    and an aggregation state per window; each micro-batch writes the counts
    it changed under its batch id, and the newest count of each window and
    outcome is the result."""
    decoded = intake.request_validate(
        intake.request_json_parse(requests_stream.dropDuplicates(["request_id"]))
    )
    counted = decoded.select(
        truncate_micros(ns_to_timestamp(F.col("received_ns")), TEN_MINUTES_MICROS).alias("window_start"),
        F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("outcome"),
    ).groupBy("window_start", "outcome").agg(F.count(F.lit(1)).alias("requests"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, f"{output}/updates", batch_id)

    return (
        counted.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )


def request_reject_result(spark: SparkSession, output: str) -> DataFrame:
    updates = spark.read.schema(
        "window_start TIMESTAMP, outcome STRING, requests BIGINT, batch_id BIGINT"
    ).parquet(f"{output}/updates")
    return updates.groupBy("window_start", "outcome").agg(
        F.max_by("requests", "batch_id").alias("requests")
    )


# ------------------------------------------------------------ dedup


def landing_dedup_stream(files_stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Passes each landed (file name, landing time, content) on once.  The
    deduplication state holds a hash of the content, not the content, and
    keeps every triple seen, so a repeat is dropped however late it comes."""
    keyed = files_stream.withColumn("_content_sha", F.sha2(F.col("content"), 256))
    unique = keyed.dropDuplicates(["file_name", "landed_at", "_content_sha"]).drop("_content_sha")
    return (
        unique.writeStream.format("json")
        .option("path", f"{output}/files")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landing_dedup_result(spark: SparkSession, output: str) -> DataFrame:
    return (
        spark.read.schema("file_name STRING, landed_at TIMESTAMP, content STRING")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(f"{output}/files")
    )


# ------------------------------------------------------------ messages and landings


def decoded_messages(messages_stream: DataFrame) -> DataFrame:
    """Messages whose body is a JSON object with a string ``filename``."""
    v = J.parse(F.col("body"))
    return messages_stream.select(
        "message_id", "sent_at", F.when(J.is_object(v), J.string_member(v, "filename")).alias("filename")
    ).where(F.col("filename").isNotNull())


def message_landing_join_stream(messages_stream: DataFrame, files_stream: DataFrame,
                                output: str, checkpoint: str, lateness: str = "1 day") -> StreamingQuery:
    """Pairs each job message with the landings of its file that happened at
    most an hour before it was sent.  ``lateness`` is how far a row may be
    behind the newest event of earlier micro-batches and still find its pair;
    later rows are dropped.  Join state for unmatched rows is kept that long
    beyond the hour of the time condition.  Pairs are written per micro-batch
    and deduplicated when read."""
    msgs = decoded_messages(messages_stream).withWatermark("sent_at", lateness).alias("m")
    files = files_stream.select("file_name", "landed_at").withWatermark("landed_at", lateness).alias("f")
    joined = msgs.join(
        files,
        F.expr("m.filename = f.file_name AND f.landed_at <= m.sent_at AND m.sent_at <= f.landed_at + INTERVAL 1 HOUR"),
        "inner",
    ).select(
        F.col("m.message_id").alias("message_id"),
        F.col("f.file_name").alias("request_key"),
        F.col("f.landed_at").alias("landed_at"),
        F.col("m.sent_at").alias("sent_at"),
    )
    return batch_sink(joined, checkpoint, lambda b, i: overwrite_batch(b, f"{output}/pairs", i))


def message_landing_result(spark: SparkSession, output: str) -> DataFrame:
    pairs = spark.read.schema(
        "message_id BIGINT, request_key STRING, landed_at TIMESTAMP, sent_at TIMESTAMP, batch_id BIGINT"
    ).parquet(f"{output}/pairs")
    return pairs.drop("batch_id").distinct().select(
        "*", seconds_between(F.col("sent_at"), F.col("landed_at")).alias("lag_seconds")
    )


def stalled_requests_stream(messages_stream: DataFrame, landings_stream: DataFrame,
                            output: str, checkpoint: str) -> StreamingQuery:
    """Records job messages and landings (``request_key, landed_at``) as they
    arrive, each micro-batch under its batch id.  :func:`stalled_result` tells
    which messages are stalled, so a landing that comes in a later batch still
    answers its message."""
    messages = decoded_messages(messages_stream).select(
        "message_id", F.col("filename").alias("request_key"), "sent_at", F.lit(None).cast("timestamp").alias("landed_at")
    )
    landings = landings_stream.select(
        F.lit(None).cast("bigint").alias("message_id"), "request_key", F.lit(None).cast("timestamp").alias("sent_at"), "landed_at"
    )
    return batch_sink(
        messages.unionByName(landings), checkpoint, lambda b, i: overwrite_batch(b.distinct(), f"{output}/events", i)
    )


def stalled_result(spark: SparkSession, output: str, as_of: datetime | None = None) -> DataFrame:
    """Messages with no landing of their file within an hour before or after
    they were sent.  With ``as_of``, only messages whose hour was over by then;
    without, the streams are taken as ended."""
    events = spark.read.schema(
        "message_id BIGINT, request_key STRING, sent_at TIMESTAMP, landed_at TIMESTAMP, batch_id BIGINT"
    ).parquet(f"{output}/events")
    messages = events.where("message_id IS NOT NULL").dropDuplicates(["message_id"])
    if as_of is not None:
        messages = messages.where(F.col("sent_at") + F.expr("INTERVAL 1 HOUR") < F.lit(as_of))
    # Matched by hour as well, so a key landed all day meets only near landings.
    hour = F.floor(F.unix_micros("landed_at") / HOUR_MICROS)
    landings = events.where("message_id IS NULL").select(
        F.col("request_key").alias("_key"), F.col("landed_at").alias("_at"), F.explode(F.array(hour - 1, hour, hour + 1)).alias("_hour")
    ).distinct()
    return messages.join(
        landings,
        (F.col("request_key") == F.col("_key"))
        & (F.floor(F.unix_micros("sent_at") / HOUR_MICROS) == F.col("_hour"))
        & F.abs(F.unix_micros("_at") - F.unix_micros("sent_at")).between(0, HOUR_MICROS),
        "left_anti",
    ).select("message_id", "request_key", "sent_at")


# ------------------------------------------------------------ demand


def route_demand_sliding_windows(requests_stream: DataFrame, lexicon: DataFrame, airports: DataFrame,
                                 output: str, checkpoint: str) -> StreamingQuery:
    """Accepted requests per origin place over 24-hour windows sliding every
    six hours.  Each micro-batch resolves its requests and writes the
    accepted ones under its batch id; windows are counted over distinct
    request ids when the result is read."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = search.request_resolve(batch, lexicon, airports)
        accepted = resolved.where(F.col("reject_reason").isNull()).select("request_id", "received_ns", "origin")
        overwrite_batch(accepted, f"{output}/accepted", batch_id)

    return batch_sink(requests_stream, checkpoint, handle)


def route_demand_result(spark: SparkSession, output: str) -> DataFrame:
    accepted = spark.read.schema(
        "request_id BIGINT, received_ns BIGINT, origin STRING, batch_id BIGINT"
    ).parquet(f"{output}/accepted").dropDuplicates(["request_id"])
    ts = ns_to_timestamp(F.col("received_ns"))
    last_start = truncate_micros(ts, SIX_HOURS_MICROS)
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(DAY_MICROS // SIX_HOURS_MICROS - 1)),
        lambda k: F.timestamp_micros(F.unix_micros(last_start) - k * F.lit(SIX_HOURS_MICROS)),
    )
    return accepted.select("request_id", "origin", F.explode(starts).alias("window_start")).groupBy(
        "window_start", "origin"
    ).agg(F.count_distinct("request_id").alias("requests"))
