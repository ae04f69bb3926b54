"""Ticket jobs: silver, direct and one-stop tickets, and the transform job
that writes every landed request's tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import silver as silver_ops
from fareflow.operators import tickets as ticket_ops
from fareflow.schemas import ONE_STOP_COLUMNS, TICKET_READ_DDL
from fareflow.session import run_folder
from fareflow.sources import tickets as ticket_io
from fareflow.tables import read_table

TICKET_FILE_COLUMNS = ["request_key", "escale", *ONE_STOP_COLUMNS]


def silver_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of every landed offer, keyed by request."""
    return silver_ops.silver_offers(read_table(spark, folder, "offers", TICKET_READ_DDL), read_table(spark, folder, "airlines"))


def direct_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Direct tickets of every landed offer, whatever its request's flag."""
    silver = silver_offers(spark, folder)
    return ticket_ops.direct_tickets(silver, read_table(spark, folder, "airports"))


def one_stop_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """One-stop tickets of every landed offer, deduplicated per request."""
    silver = silver_offers(spark, folder)
    return ticket_ops.one_stop_tickets(silver, read_table(spark, folder, "airports"))


def landed_tickets(
    offers: DataFrame, airlines: DataFrame, airports: DataFrame, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Tickets of landed offer rows, direct or one-stop as the flag in each
    row's request key says; keys without a flag give none.  One-stop tickets
    are deduplicated per request key (and ``extra_keys``)."""
    keys = ("request_key", "escale", *extra_keys)
    flagged = ticket_ops.with_key_flag(offers)
    silver = silver_ops.silver_offers(flagged, airlines, keys=keys)
    return ticket_ops.stopover_dispatch(silver, airports, keys=keys)


def ticket_files_from_landings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The transform job over all landings: stores every request's tickets in
    the ticket folder ``output``, in place of its earlier ones, and returns the
    tickets stored there.  Without ``output`` they go to a new folder."""
    offers = read_table(spark, folder, "offers", TICKET_READ_DDL)
    tickets = landed_tickets(offers, read_table(spark, folder, "airlines"), read_table(spark, folder, "airports"))
    output = output or run_folder(spark, "ticket_files")
    ticket_io.replace_requests(offers.select("request_key"), tickets, output)
    return ticket_io.stored_tickets(spark, output).select(*TICKET_FILE_COLUMNS)
