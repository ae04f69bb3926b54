"""Reports over requests: outcomes, popular routes, conversion, unknown
words, hourly volume and client retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.keys import ns_to_timestamp
from fareflow.functions.timeparts import utc_hour
from fareflow.operators.text import MARKERS
from fareflow.session import bounded_broadcast


def request_funnel(resolved: DataFrame) -> DataFrame:
    """Requests per outcome (``accepted`` or the reject reason) and its share."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    counted = resolved.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("requests"))
    # One row per outcome: a window over this handful of rows gives the total.
    return counted.select(
        "outcome", "requests", (F.col("requests") / F.sum("requests").over(Window.partitionBy())).alias("share")
    )


def top_routes_by_requests(resolved: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most requested (origin, destination) place pairs among
    accepted requests."""
    counted = (
        resolved.where(F.col("reject_reason").isNull())
        .groupBy("origin", "destination")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    ranked = counted.orderBy(F.desc("requests"), "origin", "destination").limit(top)
    w = Window.orderBy(F.desc("requests"), "origin", "destination")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "origin", "destination", "requests")


def request_conversion(resolved: DataFrame, ticket_request_ids: DataFrame) -> DataFrame:
    """Per origin place: accepted requests, those with at least one ticket and
    the ratio."""
    accepted = resolved.where(F.col("reject_reason").isNull()).select("origin", "request_id")
    served = ticket_request_ids.select("request_id").distinct().withColumn("_served", F.lit(1))
    joined = accepted.join(served, "request_id", "left")
    per_origin = joined.groupBy("origin").agg(
        F.count_distinct("request_id").alias("accepted"),
        F.count_distinct(F.when(F.col("_served") == 1, F.col("request_id"))).alias("with_tickets"),
    )
    return per_origin.select(
        "origin", "accepted", "with_tickets", (F.col("with_tickets") / F.col("accepted")).alias("conversion")
    )


def unknown_token_report(
    normalized: DataFrame, mentions: DataFrame, lexicon: DataFrame, top: int = 100
) -> DataFrame:
    """The ``top`` query words no lexicon entry, marker, number or place
    mention explains, by the number of requests using them."""
    toks = normalized.select("request_id", F.posexplode("query_tokens").alias("position", "token"))
    covered = mentions.select(
        "request_id",
        F.explode(F.sequence(F.col("position"), F.col("position") + F.col("length") - 1)).alias("position"),
    ).distinct()
    known = bounded_broadcast(
        lexicon.select(F.col("token").alias("w")).unionByName(lexicon.select(F.col("english").alias("w")))
        .distinct()
    )
    unknown = (
        toks.where(~F.col("token").rlike("^[0-9]+$") & ~F.col("token").isin(*MARKERS))
        .join(known, F.col("token") == F.col("w"), "left_anti")
        .join(covered, ["request_id", "position"], "left_anti")
    )
    counted = unknown.groupBy("token").agg(
        F.count_distinct("request_id").alias("requests"), F.count(F.lit(1)).alias("occurrences")
    )
    ranked = counted.orderBy(F.desc("requests"), "token").limit(top)
    w = Window.orderBy(F.desc("requests"), "token")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "token", "requests", "occurrences")


def request_volume_by_hour(intake_rows: DataFrame) -> DataFrame:
    """Requests and intake rejections per UTC hour of arrival."""
    hour = utc_hour(ns_to_timestamp(F.col("received_ns")))
    return intake_rows.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("reject_reason").alias("rejected"),
    )


def request_retry_report(raw: DataFrame) -> DataFrame:
    """Request ids received more than once, with their copy count."""
    return (
        raw.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("received_ns").alias("received_ns"))
        .where(F.col("copies") > 1)
    )
