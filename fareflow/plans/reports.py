"""Analytic and data-quality jobs over landed offers, tickets and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import choices, deals, fares, network, quality, request_reports, text
from fareflow.operators import tickets as ticket_ops
from fareflow.plans import gold
from fareflow.plans import requests as request_jobs
from fareflow.schemas import ANALYTICS_READ_DDL, SEARCH_READ_DDL, TICKET_READ_DDL

from fareflow.session import checkpointed, open_writers, run_folder
from fareflow.tables import read_table


def _offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers with only the fields the reports read."""
    return read_table(spark, folder, "offers", ANALYTICS_READ_DDL)


# ------------------------------------------------------------ fares


def route_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fare statistics per route and currency."""
    return fares.route_fare_summary(_offers(spark, folder))


def fare_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest fare per route, departure day and currency."""
    return fares.fare_calendar(_offers(spark, folder))


def expected_fares(spark: SparkSession, folder: str) -> DataFrame:
    """What each priced offer should cost, learned from other requests' offers."""
    return deals.expected_fares(_offers(spark, folder))


def self_transfer_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest pair of separate direct flights against the cheapest through offer."""
    return deals.self_transfer_fares(_offers(spark, folder))


def best_offers_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of each request that no other beats on price, travel time and stops."""
    return choices.best_offers_per_request(_offers(spark, folder))


def buy_or_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that no lower fare shows up within so many days."""
    return choices.buy_or_wait(_offers(spark, folder))


def connecting_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Unbeaten journeys with any number of changes between direct flights."""
    return choices.connecting_journeys(_offers(spark, folder))


def offer_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers priced above three times their route's lower median."""
    return fares.offer_price_outliers(_offers(spark, folder))


def route_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile fare per route and currency."""
    return fares.route_fare_quantiles(_offers(spark, folder))


def route_airline_competition(spark: SparkSession, folder: str) -> DataFrame:
    """Competing validating airlines and the cheapest one per route."""
    return fares.route_airline_competition(_offers(spark, folder))


def advance_purchase_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Fares by days between search and departure."""
    return fares.advance_purchase_fares(_offers(spark, folder))


def fare_watch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest price per landing of repeatedly landed keys, with its change."""
    return fares.fare_watch_history(_offers(spark, folder))


def cheapest_ticket_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest ticket price per request and how many tickets share it."""
    tickets = gold.landed_tickets(
        read_table(spark, folder, "offers", TICKET_READ_DDL),
        read_table(spark, folder, "airlines"),
        read_table(spark, folder, "airports"),
    )
    return fares.cheapest_ticket_per_request(tickets)


def direct_vs_one_stop_price(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest direct against cheapest one-stop ticket per route."""
    return fares.direct_vs_one_stop_price(gold.direct_tickets(spark, folder), gold.one_stop_tickets(spark, folder))


def stopover_hub_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stopover airports ranked by one-stop tickets through them."""
    one_stop = gold.one_stop_tickets(spark, folder)
    return ticket_ops.stopover_hub_ranking(one_stop)


# ------------------------------------------------------------ segments


def airport_change_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Connections that change airport."""
    return network.airport_change_connections(_offers(spark, folder))


def layover_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Connection time at every stopover."""
    return network.layover_durations(_offers(spark, folder))


def itinerary_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Travel time in minutes of every itinerary."""
    return network.itinerary_durations(_offers(spark, folder))


def segment_fare_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Each flown segment with each traveller's matching fare entry."""
    return network.segment_fare_flatten(_offers(spark, folder))


def cabin_mix_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Mix of cabins offered per route."""
    return network.cabin_mix_by_route(_offers(spark, folder))


def codeshare_share(spark: SparkSession, folder: str) -> DataFrame:
    """Segments flown by another carrier than the validating airline."""
    return network.codeshare_share(_offers(spark, folder))


def connection_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Airports reachable within three flown segments."""
    return network.connection_reachability(_offers(spark, folder))


def distinct_estimates_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct destinations and requests per origin airport."""
    return quality.distinct_estimates_per_origin(_offers(spark, folder))


def airline_offer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of offers validated by each airline code."""
    return quality.airline_offer_share(_offers(spark, folder), read_table(spark, folder, "airlines"))


# ------------------------------------------------------------ quality


def offer_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validates every offer row and writes whole offers to two tables, clean
    ones and a quarantine with reasons (folders ``table=clean`` and
    ``table=quarantine``); returns the verdicts as written."""
    checked = quality.offer_validation(
        read_table(spark, folder, "offers"), read_table(spark, folder, "airlines"), read_table(spark, folder, "airports")
    ).withColumn("table", F.when(F.col("valid"), "clean").otherwise("quarantine"))
    out = run_folder(spark, "offer_validation")
    with open_writers(spark, 2):
        checked.write.partitionBy("table").parquet(out)
    written = spark.read.schema(checked.schema).parquet(out)
    return written.select("request_key", "landed_at", "offer_id", "reasons", "valid")


def airline_dimension_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the airline code-to-name dimension."""
    return quality.airline_dimension_audit(read_table(spark, folder, "airlines"))


def unmatched_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Codes in offers that no dimension names, per role."""
    return quality.unmatched_codes_report(
        _offers(spark, folder), read_table(spark, folder, "airlines"), read_table(spark, folder, "airports")
    )


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Landings that hold identical offer rows."""
    return quality.duplicate_landings(read_table(spark, folder, "offers"))


def landing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each request's arrival to its first landing."""
    return quality.landing_latency(
        _offers(spark, folder).select("request_key", "landed_at"),
        read_table(spark, folder, "offer_files").select("file_name", "landed_at"),
    )


def expired_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers past their last ticketing date when they landed."""
    return quality.expired_offers(_offers(spark, folder))


def alternate_airport_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers leaving from another airport than the requested one."""
    return quality.alternate_airport_offers(_offers(spark, folder), read_table(spark, folder, "airports"))


def insufficient_seat_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers with fewer bookable seats than requested passengers."""
    return quality.insufficient_seat_offers(_offers(spark, folder))


# ------------------------------------------------------------ requests


def request_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per resolution outcome, with shares."""
    return request_reports.request_funnel(request_jobs.request_resolve(spark, folder))


def top_routes_by_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most requested city pairs."""
    return request_reports.top_routes_by_requests(request_jobs.request_resolve(spark, folder))


def request_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accepted requests per origin that got a ticket."""
    # Both the denominator and the tickets start from the resolved requests:
    # they are checkpointed once (small rows, no request bodies) instead of
    # being read, shuffled and tokenised twice.
    resolved = checkpointed(request_jobs.request_resolve(spark, folder))
    # Equal searches find equal tickets: one request stands for all of them.
    search = ["origin_code", "destination_code", "travel_date", "nbPassengers", "escale"]
    accepted = resolved.where(F.col("reject_reason").isNull())
    searches = accepted.groupBy(*search).agg(F.min("request_id").alias("request_id"), F.first("reject_reason").alias("reject_reason"))
    tickets = request_jobs.resolved_request_tickets(
        searches,
        read_table(spark, folder, "offers", SEARCH_READ_DDL),
        read_table(spark, folder, "airlines"),
        read_table(spark, folder, "airports"),
    )
    served = searches.join(tickets.select("request_id"), "request_id", "left_semi")
    return request_reports.request_conversion(resolved, accepted.join(served.select(*search), search, "left_semi"))


def unknown_token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Request words the lexicon and city list do not explain."""
    normalized = request_jobs.normalized_requests(spark, folder)
    mentions = text.location_mentions(normalized, read_table(spark, folder, "airports"))
    return request_reports.unknown_token_report(normalized, mentions, read_table(spark, folder, "lexicon"))


def request_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and intake rejections per hour."""
    return request_reports.request_volume_by_hour(request_jobs.request_intake(spark, folder))


def request_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids received more than once."""
    return request_reports.request_retry_report(read_table(spark, folder, "search_requests"))


