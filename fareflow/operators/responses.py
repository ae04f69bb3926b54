"""Client-facing shapes of tickets: the 14-field record, display strings and
the per-request JSON response."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.schemas import RECORD_COLUMNS

# The class shown on every ticket.
ECONOMY_LABEL = "ECONOMIQUE"


def ticket_record(tickets: DataFrame) -> DataFrame:
    """Gives direct and one-stop tickets one record shape: adds ``classe``
    (always the economy label) and nullable stopover fields, keeping every
    other column."""
    out = tickets.withColumn("classe", F.lit(ECONOMY_LABEL))
    for c in ("villeEscale", "dateEscale", "aeroportEscale"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def _shown(c: str) -> Column:
    """A field as displayed: a missing value reads ``null``."""
    return F.coalesce(F.col(c), F.lit("null"))


def ticket_labels(records: DataFrame) -> DataFrame:
    """Adds ``title`` (``depart - arrivee``) and ``subtitle`` (``prix devise``)."""
    return records.select(
        "*",
        F.concat(_shown("aeroportDepart"), F.lit(" - "), _shown("aeroportArrivee")).alias("title"),
        F.concat(_shown("prix"), F.lit(" "), _shown("devise")).alias("subtitle"),
    )


def ticket_description(records: DataFrame) -> DataFrame:
    """Adds ``description``: price, airline, class and departure date on four
    lines, with the labels the client shows (the last one is cut short)."""
    return records.withColumn(
        "description",
        F.concat(
            F.lit("Prix : "), _shown("prix"), F.lit(" "), _shown("devise"),
            F.lit("\nCompagnie : "), _shown("compagnie"),
            F.lit("\nClasse : "), _shown("classe"),
            F.lit("\nDate de d : "), _shown("dateDepart"),
        ),
    )


def response_assemble(
    keys: DataFrame, records: DataFrame, key: str = "request_key",
    fields: Sequence[str] = tuple(RECORD_COLUMNS),
) -> DataFrame:
    """One JSON array of ticket records per key of ``keys``, ``[]`` when the
    key has none, with ``n_tickets``.  Elements are sorted by their fields in
    record order (nulls first) so equal inputs give equal text.

    Identical records are first counted map-side, so the per-key array holds
    each distinct record once with its count and repeats are restored only
    when the text is written."""
    counted = records.groupBy(key, *fields).agg(F.count(F.lit(1)).alias("_n"))
    per_key = counted.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.struct(*fields).alias("r"), F.col("_n").alias("n")))).alias("_g"),
        F.sum("_n").alias("n_tickets"),
    )
    expanded = F.flatten(F.transform("_g", lambda g: F.array_repeat(g["r"], g["n"].cast("int"))))
    return (
        keys.select(key).distinct()
        .join(per_key, key, "left")
        .select(
            key,
            F.coalesce("n_tickets", F.lit(0)).cast("bigint").alias("n_tickets"),
            F.when(F.col("_g").isNull(), F.lit("[]"))
            .otherwise(F.to_json(expanded, {"ignoreNullFields": "false"}))
            .alias("response"),
        )
    )
