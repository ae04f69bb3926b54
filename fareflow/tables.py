"""Reading the named input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow import schemas

# Explicit schemas of the project's tables; read with them, never inferred.
TABLE_DDL = {
    "offers": schemas.LANDED_OFFER_DDL,
    "search_requests": schemas.SEARCH_REQUESTS_DDL,
    "job_messages": schemas.JOB_MESSAGES_DDL,
    "offer_files": schemas.OFFER_FILES_DDL,
    "airlines": schemas.AIRLINES_DDL,
    "airports": schemas.AIRPORTS_DDL,
    "lexicon": schemas.LEXICON_DDL,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """One table of ``folder`` (``<folder>/<name>.parquet``) with its known
    schema, or with ``schema`` when given: a narrower schema of nested fields
    makes the reader skip the fields it leaves out."""
    reader = spark.read
    schema = schema or TABLE_DDL.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
