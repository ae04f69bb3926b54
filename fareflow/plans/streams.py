"""Streaming jobs run to completion over a folder of tables.

Each job starts its stream with a fresh checkpoint and output folder under
the session's work folder, processes everything available, and returns the
final result read from what the stream wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import search
from fareflow.session import checkpointed, run_folder
from fareflow.streaming import alerts, incremental, monitors
from fareflow.streaming.common import run_to_end, stream_table
from fareflow.tables import read_table


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    return f"{root}/output", f"{root}/checkpoint"


def incremental_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets of every landed raw offer file, processed as a stream."""
    out, ckpt = _folders(spark, "incremental_tickets")
    run_to_end(incremental.incremental_tickets(
        stream_table(spark, folder, "offer_files"),
        read_table(spark, folder, "airlines"), read_table(spark, folder, "airports"), out, ckpt,
    ))
    return incremental.current_tickets(spark, out)


def landing_volume_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Files, valid files, offers and distinct keys landed per hour."""
    out, ckpt = _folders(spark, "landing_volume")
    run_to_end(monitors.landing_volume_windows(stream_table(spark, folder, "offer_files"), out, ckpt))
    return monitors.landing_volume_result(spark, out)


def request_reject_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests per ten-minute window and intake outcome."""
    out, ckpt = _folders(spark, "request_rejects")
    run_to_end(monitors.request_reject_windows(stream_table(spark, folder, "search_requests"), out, ckpt))
    return monitors.request_reject_result(spark, out)


def landing_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file passed on once."""
    out, ckpt = _folders(spark, "landing_dedup")
    run_to_end(monitors.landing_dedup_stream(stream_table(spark, folder, "offer_files"), out, ckpt))
    return monitors.landing_dedup_result(spark, out)


def message_landing_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Job messages paired with the landings they announce."""
    out, ckpt = _folders(spark, "message_landing")
    run_to_end(monitors.message_landing_join_stream(
        stream_table(spark, folder, "job_messages"), stream_table(spark, folder, "offer_files"), out, ckpt
    ))
    return monitors.message_landing_result(spark, out)


def stalled_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Job messages with no landing within an hour."""
    out, ckpt = _folders(spark, "stalled")
    landings = stream_table(spark, folder, "offers").select("request_key", "landed_at").unionByName(
        stream_table(spark, folder, "offer_files").selectExpr("file_name AS request_key", "landed_at")
    )
    run_to_end(monitors.stalled_requests_stream(stream_table(spark, folder, "job_messages"), landings, out, ckpt))
    return monitors.stalled_result(spark, out)


def route_demand_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests per origin over sliding 24-hour windows."""
    out, ckpt = _folders(spark, "route_demand")
    run_to_end(monitors.route_demand_sliding_windows(
        stream_table(spark, folder, "search_requests"),
        read_table(spark, folder, "lexicon"), read_table(spark, folder, "airports"), out, ckpt,
    ))
    return monitors.route_demand_result(spark, out)


def cheaper_offer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing that offered an accepted request a lower price than before."""
    out, ckpt = _folders(spark, "cheaper_offers")
    accepted = search.request_resolve(
        read_table(spark, folder, "search_requests"), read_table(spark, folder, "lexicon"), read_table(spark, folder, "airports")
    ).where("reject_reason IS NULL")
    run_to_end(alerts.watch_offers(stream_table(spark, folder, "offers"), checkpointed(accepted), out, ckpt))
    return alerts.cheaper_offer_alerts(spark, out)
