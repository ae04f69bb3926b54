"""The raw landing zone: one landed file per request key, holding a JSON
array of offers.

A file name can land several times; the version with the latest landing time
(ties: the greatest content) is the one that counts.  A file is valid when
its content is one JSON array whose elements are all JSON objects (``[]``
included); anything else (cut text, Python literals, a wrapper object, empty
text) is quarantined with a reason, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming.readwriter import DataStreamReader
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.utils import AnalysisException

from fareflow.functions import jsontext as J
from fareflow.functions.keys import key_flag
from fareflow.functions.timeparts import utc_date
from fareflow.schemas import OFFER_DDL
from fareflow.session import checkpointed

# Landing times keep their microseconds in JSON text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LANDED_OFFER_JSON_DDL = (
    "request_key STRING, escale STRING, landed_at TIMESTAMP, landed_date DATE, "
    "position INT, offer_json STRING"
)
QUARANTINE_DDL = "file_name STRING, landed_at TIMESTAMP, invalid_reason STRING, landed_date DATE"


def _offer_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    return reader.option("wholetext", True).text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def offer_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored offer files, one JSON array each and named by their request key,
    as ``file_name, landed_at, content``.  A filter on ``file_name`` keeps other
    files from being opened."""
    return _offer_files(spark.read.option("ignoreMissingFiles", True), folder)


def offer_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of :func:`offer_file_scan` as a stream of newly stored files."""
    return _offer_files(spark.readStream, folder)


def latest_file_versions(files: DataFrame) -> DataFrame:
    """One row per ``file_name``: the version with the greatest ``landed_at``,
    ties broken by the greatest ``content``."""
    latest = files.groupBy("file_name").agg(F.max(F.struct("landed_at", "content")).alias("v"))
    return latest.select("file_name", "v.landed_at", "v.content")


def file_check(files: DataFrame) -> DataFrame:
    """Adds ``n_offers`` (element count of a valid file, else null) and
    ``invalid_reason`` (null for a valid file)."""
    v = J.parse(F.col("content"))
    kind = F.schema_of_variant(v)
    n = J.object_array_size(F.col("content"))
    reason = (
        F.when(n.isNotNull(), F.lit(None).cast("string"))
        .when(F.trim(F.col("content")) == "", F.lit("empty_text"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~kind.startswith("ARRAY"), F.lit("not_an_array"))
        .when(n.isNull(), F.lit("non_object_element"))
    )
    return files.select("*", n.alias("n_offers"), reason.alias("invalid_reason"))


def landed_offer_rows(checked: DataFrame) -> DataFrame:
    """Each element of a valid file as one row: ``request_key, escale,
    landed_at, landed_date, position, offer_json``.  A valid empty array keeps
    one row with null position and offer so its request still shows as
    landed."""
    elements = J.elements(F.col("content"))
    return checked.where(F.col("invalid_reason").isNull()).select(
        F.col("file_name").alias("request_key"),
        key_flag(F.col("file_name")).alias("escale"),
        "landed_at",
        utc_date(F.col("landed_at")).alias("landed_date"),
        F.posexplode_outer(elements).alias("position", "offer"),
    ).select(
        "request_key", "escale", "landed_at", "landed_date",
        F.col("position").cast("int").alias("position"),
        F.when(F.col("offer").isNotNull(), F.to_json("offer")).alias("offer_json"),
    )


def _with_earlier(rows: DataFrame, path: str, ddl: str, key: str, names: DataFrame) -> DataFrame:
    """``rows`` and those already stored under ``path`` for the same landing
    dates, without the keys that land now.  The stored ones are checkpointed,
    because their partitions are about to be replaced."""
    try:
        stored = rows.sparkSession.read.schema(ddl).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return rows
    same_day = stored.join(names.select("landed_date").distinct(), "landed_date", "left_semi")
    kept = same_day.join(names.select(F.col("file_name").alias(key)), key, "left_anti")
    return rows.unionByName(checkpointed(kept.select(*rows.columns)))


def raw_offers_landing(files: DataFrame, path: str, quarantine_path: str) -> None:
    """Lands the latest version of every file: valid files as JSON Lines
    partitioned by ``landed_date`` (null fields kept), one output file per
    request key; invalid files to the quarantine with their reason, also by
    landing date.  Requests that landed on the same days before stay, unless
    their key lands again."""
    checked = file_check(latest_file_versions(files)).cache()
    rows = landed_offer_rows(checked)
    refused = checked.where(F.col("invalid_reason").isNotNull()).select(
        "file_name", "landed_at", "invalid_reason", utc_date(F.col("landed_at")).alias("landed_date")
    )
    names = checked.select("file_name", utc_date(F.col("landed_at")).alias("landed_date"))
    rows = _with_earlier(rows, path, LANDED_OFFER_JSON_DDL, "request_key", names)
    refused = _with_earlier(refused, quarantine_path, QUARANTINE_DDL, "file_name", names)
    (
        rows.repartition("request_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy("landed_date")
        .json(path)
    )
    (
        refused.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy("landed_date")
        .json(quarantine_path)
    )
    checked.unpersist()


def landed_offers_scan(spark: SparkSession, path: str) -> DataFrame:
    """Reads landed offer rows back with an explicit schema."""
    return (
        spark.read.schema(LANDED_OFFER_JSON_DDL)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def file_offer_documents(checked: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The offers of valid files typed as offer documents, with
    ``request_key`` (the file name), ``landed_at`` and the ``carry`` columns."""
    docs = J.typed(F.col("content"), ArrayType(StructType.fromDDL(OFFER_DDL)))
    return checked.where(F.col("invalid_reason").isNull()).select(
        F.col("file_name").alias("request_key"), "landed_at", *carry, F.explode(docs).alias("d")
    ).select("request_key", "landed_at", *carry, "d.*")

