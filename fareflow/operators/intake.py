"""Decoding and validating raw request bodies and job messages.

Bodies are parsed once into Spark's VARIANT type, which keeps each member's
JSON type, so a number sent where text was expected is caught instead of
being coerced.  A bad body never fails the job: it keeps its row and gets a
reject reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import jsontext as J
from fareflow.functions.keys import key_flag

FLAGS = ("true", "false")


def distinct_requests(raw: DataFrame) -> DataFrame:
    """One row per request id; a client retry repeats its whole row."""
    return raw.dropDuplicates(["request_id"])


def request_json_parse(requests: DataFrame) -> DataFrame:
    """Decodes ``body`` into ``query``, ``date``, ``escale`` and ``nbPassengers``
    and adds ``is_object``.  ``query``/``date`` are kept only when they are
    JSON strings; a missing or null ``escale`` means ``"false"`` and a
    non-string one is null; a missing or null ``nbPassengers`` means 1 and a
    non-integer one is null.  A body that is not a JSON object gives nulls."""
    v = J.parse(F.col("body"))
    obj = J.is_object(v)
    escale_kind = J.member_kind(v, "escale")
    nb_kind = J.member_kind(v, "nbPassengers")
    escale = F.when(escale_kind.isin("absent", "null"), F.lit("false")).otherwise(J.string_member(v, "escale"))
    nb = F.when(nb_kind.isin("absent", "null"), F.lit(1)).otherwise(J.integer_member(v, "nbPassengers"))
    return requests.select(
        "*",
        obj.alias("is_object"),
        F.when(obj, J.string_member(v, "query")).alias("query"),
        F.when(obj, J.string_member(v, "date")).alias("date"),
        F.when(obj, escale).alias("escale"),
        F.when(obj, nb).cast("int").alias("nbPassengers"),
    )


def request_validate(decoded: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: the first of ``malformed_json``,
    ``bad_passengers`` (not 1 to 6) and ``bad_escale`` (not exactly
    ``"true"`` or ``"false"``) that applies, else null."""
    nb = F.col("nbPassengers")
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed_json"))
        .when(nb.isNull() | ~nb.between(1, 6), F.lit("bad_passengers"))
        .when(F.col("escale").isNull() | ~F.col("escale").isin(*FLAGS), F.lit("bad_escale"))
    )
    return decoded.withColumn("reject_reason", reason)


def request_intake(raw: DataFrame) -> DataFrame:
    """Raw request bodies to one typed, validated row per request id."""
    checked = request_validate(request_json_parse(distinct_requests(raw)))
    return checked.select(
        "request_id", "received_ns", "query", "date", "escale", "nbPassengers", "reject_reason"
    )


def job_message_intake(raw: DataFrame) -> DataFrame:
    """Job messages to one row per message id with ``filename``, ``escale`` and
    the first reject reason of ``malformed_json``, ``missing_filename``,
    ``bad_escale`` and ``flag_mismatch`` (the flag differs from the one
    written in the filename)."""
    v = J.parse(F.col("body"))
    obj = J.is_object(v)
    decoded = raw.dropDuplicates(["message_id"]).select(
        "message_id",
        "sent_at",
        obj.alias("is_object"),
        F.when(obj, J.string_member(v, "filename")).alias("filename"),
        F.when(obj, J.string_member(v, "escale")).alias("escale"),
    )
    fname, escale = F.col("filename"), F.col("escale")
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed_json"))
        .when(fname.isNull() | (fname == ""), F.lit("missing_filename"))
        .when(escale.isNull() | ~escale.isin(*FLAGS), F.lit("bad_escale"))
        .when(~escale.eqNullSafe(key_flag(fname)), F.lit("flag_mismatch"))
    )
    return decoded.select("message_id", "sent_at", "filename", "escale", reason.alias("reject_reason"))
