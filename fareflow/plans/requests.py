"""Request jobs: intake, text reading, resolution, offer search and the whole
gateway job from raw request bodies to ticket records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.keys import ns_to_timestamp
from fareflow.functions.timeparts import utc_date
from fareflow.operators import datetags, entities, intake, search, suggestions, text, translation
from fareflow.operators import silver as silver_ops
from fareflow.operators import tickets as ticket_ops
from fareflow.operators.responses import ticket_record
from fareflow.schemas import RECORD_COLUMNS, SEARCH_READ_DDL
from fareflow.session import checkpointed, shuffled
from fareflow.tables import read_table


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")


def request_intake(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per request id with its intake reject reason."""
    return intake.request_intake(_requests(spark, folder))


def job_message_intake(spark: SparkSession, folder: str) -> DataFrame:
    """One row per job message id: filename, flag and reject reason."""
    return intake.job_message_intake(read_table(spark, folder, "job_messages"))


def normalized_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose body is a JSON object, with their tokens."""
    objects = intake.request_intake(_requests(spark, folder)).where(
        F.col("reject_reason").isNull() | (F.col("reject_reason") != "malformed_json")
    )
    return text.request_text_normalize(objects, read_table(spark, folder, "lexicon"))


def request_text_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Query and date text of every request as English tokens."""
    return normalized_requests(spark, folder).select("request_id", "query_tokens", "date_tokens")


def location_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Token positions where a known city name starts, per request."""
    return text.location_mentions(normalized_requests(spark, folder), read_table(spark, folder, "airports"))


def route_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Origin and destination places of every request with a text query."""
    normalized = normalized_requests(spark, folder).where(F.col("has_query"))
    routed = search.routed_requests(normalized, read_table(spark, folder, "airports"))
    return routed.select("request_id", "origin", "destination")


def place_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The closest known city for each place a request names that no city matches."""
    airports = read_table(spark, folder, "airports")
    routed = search.routed_requests(normalized_requests(spark, folder), airports)
    return suggestions.place_suggestions(routed, airports)


def travel_date_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Day, month, year and calendar date of every request with a text date."""
    normalized = normalized_requests(spark, folder).where(F.col("has_date"))
    dated = text.iso_date_assemble(text.date_parts_extract(normalized))
    return dated.select("request_id", "day", "month", "year", "travel_date")


def first_airport_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The city lookup: lowest airport code per place name."""
    return text.first_airport_per_city(read_table(spark, folder, "airports"))


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    return search.request_resolve(
        _requests(spark, folder), read_table(spark, folder, "lexicon"), read_table(spark, folder, "airports")
    )


def request_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Every request resolved to codes, date and key, or its reject reason."""
    return _resolved(spark, folder)


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return _resolved(spark, folder).where(F.col("reject_reason").isNull())


def offer_search_join(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests paired with every landed offer of their search."""
    pairs = search.offer_search_join(
        _accepted(spark, folder), read_table(spark, folder, "offers", SEARCH_READ_DDL)
    )
    return pairs.select(
        "request_id", "request_key", "offer_request_key", "landed_at", F.col("id").alias("offer_id")
    )


def gateway_tickets(raw: DataFrame, lexicon: DataFrame, airports: DataFrame,
                    offers: DataFrame, airlines: DataFrame) -> DataFrame:
    """Tickets of every (accepted request, matching offer) pair, direct or
    one-stop as the request asked, keyed by ``request_id``.  All offers that a
    request matches form one result: its one-stop tickets are deduplicated
    across them, whichever landing they come from."""
    resolved = search.request_resolve(raw, lexicon, airports)
    return resolved_request_tickets(resolved, offers, airlines, airports)


def resolved_request_tickets(resolved: DataFrame, offers: DataFrame, airlines: DataFrame,
                             airports: DataFrame) -> DataFrame:
    """Gateway tickets of already resolved requests (rejected ones give none)."""
    keys = ("request_id", "escale")
    accepted = resolved.where(F.col("reject_reason").isNull())
    pairs = search.offer_search_join(
        accepted.select("request_id", "origin_code", "destination_code", "travel_date", "nbPassengers", "escale"),
        offers,
    )
    silver = silver_ops.silver_offers(pairs, airlines, keys=keys)
    return ticket_ops.stopover_dispatch(silver, airports, keys=keys)


def matched_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Gateway tickets of every request of ``folder``."""
    return gateway_tickets(
        _requests(spark, folder), read_table(spark, folder, "lexicon"), read_table(spark, folder, "airports"),
        read_table(spark, folder, "offers", SEARCH_READ_DDL), read_table(spark, folder, "airlines"),
    )


def search_request_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The whole gateway job: raw request bodies to ticket records."""
    return ticket_record(matched_tickets(spark, folder)).select("request_id", *RECORD_COLUMNS)


def location_entity_recognition(spark: SparkSession, folder: str) -> DataFrame:
    """Place spans found by a token classifier trained on the requests' own
    text (labels from the known city names), in every request's query."""
    intake_rows = intake.request_intake(_requests(spark, folder)).where(F.col("query").isNotNull())
    return entities.location_entity_recognition(
        intake_rows.select("request_id", "query", "date"),
        read_table(spark, folder, "lexicon"),
        read_table(spark, folder, "airports"),
    ).select("request_id", "position", "length", "place", "probability")


def date_entity_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Travel day, month and year of every request with a text date, read by a
    tagger that learns from ``date_examples``; relative dates ("tomorrow", "in 3
    weeks") count from the day the request arrived."""
    learnt = datetags.learn_dates(read_table(spark, folder, "date_examples"))
    rows = intake.request_intake(_requests(spark, folder)).where("date IS NOT NULL")
    asked = rows.select("request_id", ns_to_timestamp("received_ns").alias("asked_at"), F.col("date").alias("text"))
    found = datetags.tag_dates(asked, learnt)
    parts = [part("travel_date").alias(name) for name, part in (("day", F.dayofmonth), ("month", F.month), ("year", F.year))]
    return found.select("request_id", utc_date("asked_at").alias("anchor_date"), *parts, "travel_date")


def query_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Route and date text of every request in English, with the language each
    was taken for, as learnt from ``translation_pairs``."""
    learnt = translation.learn_translation(read_table(spark, folder, "translation_pairs"))
    rows = intake.request_intake(_requests(spark, folder)).where("query IS NOT NULL OR date IS NOT NULL").select("request_id", "query", "date")
    texts = rows.select(F.explode(F.array("query", "date")).alias("text"))
    english = checkpointed(translation.translate(texts, learnt))
    for column in ("query", "date"):
        named = english.select(F.col("text").alias(column), F.col("lang").alias(f"{column}_lang"), F.col("english").alias(f"{column}_english"))
        rows = rows.join(shuffled(named), column, "left")
    return rows.select("request_id", "query_lang", "query_english", "date_lang", "date_english")
