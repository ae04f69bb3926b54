"""What a flight should cost, and cheaper ways to fly it.

``expected_fares`` learns a price for every landed offer from the offers of
other requests.  ``self_transfer_fares`` joins separately offered direct
flights into one-stop journeys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import routes
from fareflow.functions.durations import local_clock_seconds
from fareflow.session import checkpointed

# What groups similar offers, from coarse to fine: each level adds columns to
# the ones before it.
FARE_LEVELS = (("currency",), ("party", "cabin"), ("trips", "segments"), ("origin", "destination"))

# A finer group's mean counts as much as the coarser estimate once the group
# holds this many offers of other requests.
PRIOR_OFFERS = 10.0

SHORTEST_TRANSFER_S, LONGEST_TRANSFER_S = 3600, 86_400


def expected_fares(offers: DataFrame) -> DataFrame:
    """Every offer with a route and a price above 0, with ``expected_price``.

    The estimate is a mean of logarithmic prices, refined over ``FARE_LEVELS``:
    at each level the mean of the offer's group is drawn towards the estimate
    of the level before.  The offers of the row's own request are taken out of
    every mean, so a landing repeated many times doesn't predict itself.  Rows
    that no other request's price says anything about get the mean of all other
    requests, or 1 when there is no other request.

    Offers are first added up per request and group, so later steps carry one
    row for each such cell and a request landed all day is one of many."""
    features = [c for level in FARE_LEVELS for c in level]
    first_traveller = F.get(F.col("travelerPricings"), 0)
    rows = offers.where(routes.has_route()).select(
        "request_key", F.col("id").alias("offer_id"), "landed_at",
        F.col("price.currency").alias("currency"),
        routes.offer_price().alias("price"),
        F.size("travelerPricings").alias("party"),
        F.get(first_traveller["fareDetailsBySegment"], 0)["cabin"].alias("cabin"),
        F.size("itineraries").alias("trips"),
        F.size(routes.first_segments()).alias("segments"),
        routes.route_origin().alias("origin"), routes.route_destination().alias("destination"),
    ).where(F.col("price") > 0)
    cells = checkpointed(rows.groupBy("request_key", *features).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.ln(F.col("price").cast("double"))).alias("s")
    ))
    # Groups are joined as structs, in which nulls equal each other.
    expected = cells.select("request_key", F.struct(*features).alias("offer"), F.lit(0.0).alias("estimate"))
    group = [F.lit(0).alias("all")]
    for level in ((), *FARE_LEVELS):
        group += [F.col(f"offer.{c}") for c in level]
        own = cells.select("request_key", "n", "s", F.struct(*features).alias("offer")).groupBy(
            "request_key", F.struct(*group).alias("group")
        ).agg(F.sum("n").alias("own_n"), F.sum("s").alias("own_s"))
        total = own.groupBy("group").agg(F.sum("own_n").alias("all_n"), F.sum("own_s").alias("all_s"))
        others = own.join(total, "group").select(
            "request_key", "group", (F.col("all_n") - F.col("own_n")).alias("n"), (F.col("all_s") - F.col("own_s")).alias("s")
        )
        prior = PRIOR_OFFERS if level else 0.0
        weight = F.col("n") + prior
        refined = F.when(weight > 0, (F.col("s") + prior * F.col("estimate")) / weight).otherwise(F.col("estimate"))
        expected = expected.withColumn("group", F.struct(*group)).join(others, ["request_key", "group"]).select(
            "request_key", "offer", refined.alias("estimate")
        )
    return rows.withColumn("offer", F.struct(*features)).join(expected, ["request_key", "offer"]).select(
        "request_key", "offer_id", "landed_at", "currency", "price", F.exp("estimate").alias("expected_price")
    )


def self_transfer_fares(offers: DataFrame) -> DataFrame:
    """The cheapest pair of separately offered direct flights per origin,
    destination, departure day, currency and party, beside the cheapest through
    offer (null if none).

    The second flight leaves from the airport where the first lands, 1 to 24
    hours later by that airport's clock, and doesn't return to the origin.
    Flights are first reduced to the lowest price for each pair of airports and
    clock time, so repeated offers don't multiply pairs, and are matched by
    airport and day: a task meets only the flights of an airport's day."""
    one_trip = offers.where((F.size("itineraries") == 1) & routes.has_route() & (F.size("travelerPricings") > 0))
    segments = routes.first_segments()
    counting = one_trip.select(
        routes.route_origin().alias("origin"), routes.route_destination().alias("destination"),
        routes.departure_date().alias("departure_date"),
        F.col("price.currency").alias("currency"), F.size("travelerPricings").alias("party"),
        routes.offer_price().alias("price"), (F.size(segments) == 1).alias("direct"),
        local_clock_seconds(routes.first_departure_at()).alias("leaves"),
        local_clock_seconds(F.get(segments, 0)["arrival"]["at"]).alias("lands"),
    ).where("price IS NOT NULL AND currency IS NOT NULL")
    fare = ["currency", "party"]
    flights = counting.where("direct AND origin IS NOT NULL AND destination IS NOT NULL")
    first = flights.where("departure_date IS NOT NULL AND lands IS NOT NULL").groupBy(
        "origin", F.col("destination").alias("hub"), "departure_date", "lands", *fare
    ).agg(F.min("price").alias("first_price"))
    second = flights.where("leaves IS NOT NULL").groupBy(
        F.col("origin").alias("hub"), "destination", "leaves", *fare
    ).agg(F.min("price").alias("second_price"))
    day = F.floor(F.col("lands") / 86_400)
    pairs = first.withColumn("day", F.explode(F.array(day, day + 1))).join(
        second.withColumn("day", F.floor(F.col("leaves") / 86_400)), ["hub", "day", *fare]
    ).where(
        (F.col("leaves") - F.col("lands")).between(SHORTEST_TRANSFER_S, LONGEST_TRANSFER_S)
        & (F.col("origin") != F.col("destination"))
    )
    journey = ["origin", "destination", "departure_date", *fare]
    split = pairs.groupBy(*journey).agg(
        F.min(F.col("first_price") + F.col("second_price")).cast("decimal(13,2)").alias("split_price")
    )
    through = counting.groupBy(*journey).agg(F.min("price").alias("through_price"))
    return split.join(through, journey, "left").select(*journey, "split_price", "through_price")
