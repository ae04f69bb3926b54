"""CSV dimensions: airline code to name, airport code to city.

Values are literal text: the header is read, no column is typed, nothing is
trimmed, and no text stands for null (so ``\\N`` and ``NA`` stay codes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LITERAL_READ = {
    "header": True,
    "inferSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

_LITERAL_WRITE = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "encoding": "UTF-8",
}


def dimension_csv_sink(df: DataFrame, path: str) -> None:
    """Writes a dimension as comma-separated text with header.  A null is
    an empty field and an empty string a quoted empty field, so the two stay
    apart when read back; values needing quotes are quoted.  ``path`` must
    not exist yet."""
    writer = df.write.mode("errorifexists")
    for k, v in _LITERAL_WRITE.items():
        writer = writer.option(k, v)
    writer.csv(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read
    for k, v in _LITERAL_READ.items():
        reader = reader.option(k, v)
    # No text stands for null: the null marker is a character that never
    # occurs, so only an unquoted empty field reads as null and "" stays the
    # empty string.
    return reader.option("nullValue", "\u0000").option("emptyValue", "").csv(path)


def airline_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """The airline dimension ``Airline_name, IATA`` from a CSV file with header."""
    return _read(spark, path).select(F.col("Airline_name").cast("string"), F.col("IATA").cast("string"))


def airport_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """``IATA`` and ``City`` of an airport CSV file, found by header name."""
    return _read(spark, path).select(F.col("IATA").cast("string"), F.col("City").cast("string"))
