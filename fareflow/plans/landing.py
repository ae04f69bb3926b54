"""Jobs at the edges of the pipeline: loading dimensions, landing raw offer
files, the client's ticket cards and responses, the upserted gold table, job
messages and request status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.jsontext import is_object, object_array_size, parse, string_member
from fareflow.operators import intake, merge, responses, retention
from fareflow.operators import tickets as ticket_ops
from fareflow.operators import silver as silver_ops
from fareflow.plans import gold
from fareflow.schemas import RECORD_COLUMNS, TICKET_READ_DDL
from fareflow.session import bounded_broadcast, checkpointed, run_folder
from fareflow.sources import dimensions, landing
from fareflow.sources import tickets as ticket_io
from fareflow.tables import read_table


def airline_names_load(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the airline dimension as CSV with header and reads it back as
    literal text."""
    out = run_folder(spark, "airline_csv")
    dimensions.dimension_csv_sink(read_table(spark, folder, "airlines"), out)
    return dimensions.airline_csv_scan(spark, out)


def airport_cities_load(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the airport dimension as CSV with its columns in another order
    and reads code and city back by header name."""
    out = run_folder(spark, "airport_csv")
    airports = read_table(spark, folder, "airports")
    dimensions.dimension_csv_sink(airports.select(*reversed(airports.columns)), out)
    return dimensions.airport_csv_scan(spark, out)


def raw_offers_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Lands every raw offer file's latest version as JSON Lines by landing
    date (invalid files to a quarantine) and returns the landed rows."""
    out = run_folder(spark, "raw_landing")
    landing.raw_offers_landing(read_table(spark, folder, "offer_files"), f"{out}/offers", f"{out}/quarantine")
    return landing.landed_offers_scan(spark, f"{out}/offers").select(
        "request_key", "escale", "landed_at", "landed_date", "position", "offer_json"
    )


def ticket_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets read back from their JSON Lines files as client records with
    title, subtitle and description."""
    written = gold.ticket_files_from_landings(spark, folder)
    cards = responses.ticket_description(responses.ticket_labels(responses.ticket_record(written)))
    return cards.select("request_key", *RECORD_COLUMNS, "title", "subtitle", "description")


def search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON array of ticket records per landed request key."""
    offers = read_table(spark, folder, "offers", TICKET_READ_DDL)
    tickets = gold.landed_tickets(offers, read_table(spark, folder, "airlines"), read_table(spark, folder, "airports"))
    records = responses.ticket_record(tickets)
    return responses.response_assemble(offers, records)


def latest_landing_tickets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merges every landing into the gold table ``output`` (newest landing per
    request key wins) and returns the tickets stored there.  Without ``output``
    the table is a new one."""
    offers = read_table(spark, folder, "offers", TICKET_READ_DDL)
    # Merging every landing at once, only each key's newest landing can win:
    # pick it on the narrow offer rows before building any ticket.
    newest = offers.groupBy("request_key").agg(F.max("landed_at").alias("landed_at"))
    latest = offers.join(newest, ["request_key", "landed_at"], "left_semi")
    tickets = gold.landed_tickets(
        latest, read_table(spark, folder, "airlines"), read_table(spark, folder, "airports"),
        extra_keys=("landed_at",),
    )
    output = output or run_folder(spark, "latest_landing")
    merge.merge_latest_landings(newest, tickets, output)
    return ticket_io.stored_tickets(spark, output)


def triggered_offers(offers: DataFrame, usable: DataFrame) -> DataFrame:
    """``offers`` whose request a message names, with the message's flag.

    They are matched as they are read, or else against hashed messages, never
    sorted by request: one busy request can hold a large share of all offers."""
    return offers.join(bounded_broadcast(usable.hint("shuffle_hash")), "request_key", "inner")


def tickets_for_job_messages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each usable job message triggers its landing's tickets with the flag it
    carries; each triggered request's output is written once, in place of its
    earlier one in the ticket folder ``output`` (by default a new folder)."""
    usable = checkpointed(
        intake.job_message_intake(read_table(spark, folder, "job_messages"))
        .where(F.col("reject_reason").isNull())
        .select(F.col("filename").alias("request_key"), "escale")
        .distinct()
    )
    offers = read_table(spark, folder, "offers", TICKET_READ_DDL)
    triggered = triggered_offers(offers, usable)
    keys = ("request_key", "escale")
    silver = silver_ops.silver_offers(triggered, read_table(spark, folder, "airlines"), keys=keys)
    tickets = ticket_ops.stopover_dispatch(silver, read_table(spark, folder, "airports"), keys=keys)
    output = output or run_folder(spark, "job_tickets")
    ticket_io.replace_requests(usable.select("request_key"), tickets, output)
    return ticket_io.stored_tickets(spark, output).select(*gold.TICKET_FILE_COLUMNS)


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Completed, failed or pending, per requested transform."""
    v = parse(F.col("body"))
    msgs = read_table(spark, folder, "job_messages").select(
        "message_id", "sent_at", F.when(is_object(v), string_member(v, "filename")).alias("request_key")
    ).where(F.col("request_key").isNotNull() & (F.col("request_key") != ""))
    asked = msgs.groupBy("request_key").agg(
        F.count_distinct("message_id").alias("messages"), F.min("sent_at").alias("first_sent_at")
    )
    landed = read_table(spark, folder, "offers").select("request_key").distinct().withColumn("_landed", F.lit(True))
    files = read_table(spark, folder, "offer_files").groupBy(F.col("file_name").alias("request_key")).agg(
        F.bool_or(object_array_size(F.col("content")).isNotNull()).alias("_valid_file")
    )
    joined = asked.join(landed, "request_key", "left").join(files, "request_key", "left")
    status = (
        F.when(F.coalesce("_landed", F.lit(False)) | F.coalesce("_valid_file", F.lit(False)), F.lit("completed"))
        .when(F.col("_valid_file").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return joined.select("request_key", status.alias("status"), "messages", "first_sent_at")


def retention_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Landed offer rows still inside the one-day retention, counted back from
    the latest landing in the table (a single value read first)."""
    offers = read_table(spark, folder, "offers")
    as_of = offers.agg(F.max("landed_at")).first()[0]
    if as_of is None:
        return offers.select("request_key", "landed_at", F.col("id").alias("offer_id")).limit(0)
    kept = retention.retention_filter(offers, as_of)
    return kept.select("request_key", "landed_at", F.col("id").alias("offer_id"))
