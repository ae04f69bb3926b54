"""Resolving requests into searches and matching them to landed offers.

Resolution names each request's places with airport codes (lowest code per
city, through a broadcast of the small city lookup), reads its travel date
and builds its request key.  Matching is a four-key equi-join of accepted
requests to offers on origin, destination, departure day and adult count;
both sides grow with the data, so it is a shuffle join, and adaptive
execution splits a hot route (a fare watched all day) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions import routes
from fareflow.operators import intake, text
from fareflow.session import bounded_broadcast

REJECT_ORDER = ("malformed_json", "bad_passengers", "bad_escale", "no_route", "unknown_city", "bad_date")


def request_key(origin_code: Column, destination_code: Column, travel_date: Column,
                passengers: Column, escale: Column, received_ns: Column) -> Column:
    """Origin, destination, ``yyyy-MM-dd`` date, passengers, flag and arrival
    nanoseconds, with no separator."""
    return F.concat(
        origin_code, destination_code, F.date_format(travel_date, "yyyy-MM-dd"),
        passengers.cast("string"), escale, received_ns.cast("string"),
    )


def normalized_requests(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One validated row per request with its query and date tokens."""
    return text.request_text_normalize(intake.request_intake(raw), lexicon)


def routed_requests(normalized: DataFrame, airports: DataFrame) -> DataFrame:
    """Adds ``origin`` and ``destination`` places read from the query tokens."""
    return text.route_extract(normalized, airports)


def city_airport_resolve(routed: DataFrame, airports: DataFrame) -> DataFrame:
    """Adds ``origin_code`` and ``destination_code``: the lowest airport code
    of each place, null when the place has no airport."""
    cities = bounded_broadcast(text.first_airport_per_city(airports).select("place", "code"))
    out = routed
    for role in ("origin", "destination"):
        out = out.join(
            cities.select(F.col("place").alias(f"_{role}_place"), F.col("code").alias(f"{role}_code")),
            F.col(role) == F.col(f"_{role}_place"),
            "left",
        ).drop(f"_{role}_place")
    return out


def request_resolve(raw: DataFrame, lexicon: DataFrame, airports: DataFrame) -> DataFrame:
    """Every raw request as a resolved search, or with the first reason it was
    rejected: ``request_id, received_ns, origin, destination, origin_code,
    destination_code, travel_date, nbPassengers, escale, reject_reason,
    request_key``."""
    routed = routed_requests(normalized_requests(raw, lexicon), airports)
    dated = text.iso_date_assemble(text.date_parts_extract(routed))
    resolved = city_airport_resolve(dated, airports)
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("origin").isNull() | F.col("destination").isNull(), F.lit("no_route")),
        F.when(F.col("origin_code").isNull() | F.col("destination_code").isNull(), F.lit("unknown_city")),
        F.when(F.col("travel_date").isNull(), F.lit("bad_date")),
    )
    key = request_key(
        F.col("origin_code"), F.col("destination_code"), F.col("travel_date"),
        F.col("nbPassengers"), F.col("escale"), F.col("received_ns"),
    )
    return resolved.select(
        "request_id", "received_ns", "origin", "destination", "origin_code", "destination_code",
        "travel_date", "nbPassengers", "escale", reason.alias("reject_reason"),
        F.when(reason.isNull(), key).alias("request_key"),
    )


def offer_search_keys(offers: DataFrame) -> DataFrame:
    """Offers with their search keys: first departure code, last arrival code
    of the first itinerary, first departure day text and adult count.  Offers
    without segments get no keys and match nothing."""
    adults = F.size(F.filter("travelerPricings", lambda t: t["travelerType"] == "ADULT"))
    return offers.where(routes.has_route()).select(
        "*",
        routes.route_origin().alias("_o"),
        routes.route_destination().alias("_d"),
        F.substring(routes.first_departure_at(), 1, 10).alias("_day"),
        F.coalesce(adults, F.lit(0)).cast("int").alias("_adults"),
    )


def offer_search_join(accepted: DataFrame, offers: DataFrame) -> DataFrame:
    """Every pair of an accepted request and an offers row matching its
    origin, destination, departure day and adult count.  The request columns
    keep their names; the offer's own ``request_key`` becomes
    ``offer_request_key``."""
    keyed = offer_search_keys(offers.withColumnRenamed("request_key", "offer_request_key"))
    req = accepted.select(
        "*",
        F.date_format("travel_date", "yyyy-MM-dd").alias("_req_day"),
    )
    cond = (
        (req["origin_code"] == keyed["_o"])
        & (req["destination_code"] == keyed["_d"])
        & (req["_req_day"] == keyed["_day"])
        & (req["nbPassengers"] == keyed["_adults"])
    )
    return req.join(keyed, cond, "inner").drop("_o", "_d", "_day", "_adults", "_req_day")
