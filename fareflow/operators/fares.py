"""Fare analytics over landed offers: route statistics, calendars, quantiles,
outliers, airline competition and price history.

All are aggregations keyed by route (first itinerary's first departure and
last arrival codes) and currency.  Where an exact order statistic is needed
(the lower median), prices are first counted per distinct value map-side, so
the ordered window runs over distinct prices, not over every offer of a busy
route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions import routes
from fareflow.functions.keys import key_received_ns, ns_to_timestamp
from fareflow.functions.prices import plain_price
from fareflow.functions.timeparts import utc_date

ROUTE = ["origin", "destination", "currency"]


def priced_routes(offers: DataFrame) -> DataFrame:
    """Offers with a route, as ``origin, destination, currency, price`` plus
    the identifying columns; ``price`` is null when not a plain decimal."""
    return offers.where(routes.has_route()).select(
        "request_key", "landed_at", F.col("id").alias("offer_id"),
        routes.route_origin().alias("origin"),
        routes.route_destination().alias("destination"),
        F.col("price.currency").alias("currency"),
        routes.offer_price().alias("price"),
        routes.departure_date().alias("departure_date"),
        F.get(F.col("validatingAirlineCodes"), 0).alias("carrier"),
    )


def route_fare_summary(offers: DataFrame) -> DataFrame:
    """Per route and currency: offers, priced offers, lowest, highest and mean price."""
    return priced_routes(offers).groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def fare_calendar(offers: DataFrame) -> DataFrame:
    """Cheapest priced fare per route, departure day and currency."""
    return (
        priced_routes(offers)
        .where(F.col("price").isNotNull())
        .groupBy("origin", "destination", "departure_date", "currency")
        .agg(F.min("price").alias("min_price"), F.count(F.lit(1)).alias("offers"))
    )


def lower_medians(priced: DataFrame, group: list[str]) -> DataFrame:
    """The lower median price of each group: the price at position
    ``ceil(n/2)`` of its ascending prices, repeats counted.  Prices are
    counted per distinct value first (combined map-side), so the ordered
    running count covers distinct prices only."""
    counts = priced.groupBy(*group, "price").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy("price")
    running = counts.select(
        "*",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(*group)).alias("_n"),
    )
    return (
        running.where(F.col("_upto") >= F.ceil(F.col("_n") / 2))
        .groupBy(*group)
        .agg(F.min("price").alias("route_median"))
    )


def offer_price_outliers(offers: DataFrame) -> DataFrame:
    """Priced offers above three times the lower median of their route and currency."""
    priced = priced_routes(offers).where(F.col("price").isNotNull())
    medians = lower_medians(priced, ROUTE)
    joined = priced.join(medians, [priced[c].eqNullSafe(medians[c]) for c in ROUTE], "inner").select(
        priced["*"], medians["route_median"]
    )
    return joined.where(F.col("price") > F.col("route_median") * 3).select(
        "request_key", "landed_at", "offer_id", *ROUTE,
        F.col("price").cast("decimal(12,2)").alias("price"),
        F.col("route_median").cast("decimal(12,2)").alias("route_median"),
    )


def route_fare_quantiles(offers: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 90th percentile fare per route and currency,
    with the exact count of priced offers."""
    priced = priced_routes(offers).where(F.col("price").isNotNull())
    value = F.col("price").cast("double")
    return priced.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).alias("p50"),
        F.percentile_approx(value, 0.9, accuracy).alias("p90"),
    )


def route_airline_competition(offers: DataFrame) -> DataFrame:
    """Per route and currency over priced offers with a validating carrier:
    distinct carriers, offers, lowest price and the (smallest) carrier that
    offers it."""
    rows = priced_routes(offers).where(F.col("price").isNotNull() & F.col("carrier").isNotNull())
    return rows.groupBy(*ROUTE).agg(
        F.countDistinct("carrier").alias("carriers"),
        F.count(F.lit(1)).alias("offers"),
        F.min("price").alias("min_price"),
        F.min_by("carrier", F.struct("price", "carrier")).alias("cheapest_carrier"),
    )


# Days-ahead bands, as (label, lowest day) from the nearest; "past" is below 0.
ADVANCE_BANDS = (("0-6", 0), ("7-13", 7), ("14-29", 14), ("30-59", 30), ("60-119", 60), ("120+", 120))


def advance_purchase_fares(offers: DataFrame) -> DataFrame:
    """Fares by days between the search and the departure, per band and currency."""
    received = utc_date(ns_to_timestamp(key_received_ns(F.col("request_key"))))
    departure = routes.departure_date()
    ahead = F.datediff(departure, received)
    band = F.when(ahead < 0, F.lit("past"))
    for (label, _), (_, upper) in zip(ADVANCE_BANDS, ADVANCE_BANDS[1:]):
        band = band.when(ahead < upper, F.lit(label))
    band = band.otherwise(F.lit(ADVANCE_BANDS[-1][0]))
    rows = offers.select(
        band.alias("band"),
        F.col("price.currency").alias("currency"),
        routes.offer_price().alias("price"),
        ahead.alias("_ahead"),
    ).where(F.col("price").isNotNull() & F.col("_ahead").isNotNull())
    return rows.groupBy("band", "currency").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min("price").alias("min_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def fare_watch_history(offers: DataFrame) -> DataFrame:
    """For keys landed at least twice: each landing's offer count and lowest
    price, and the change since the key's previous landing."""
    landings = offers.groupBy("request_key", "landed_at").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min(plain_price(F.col("price.grandTotal"))).alias("min_price"),
    )
    by_key = Window.partitionBy("request_key")
    ordered = by_key.orderBy("landed_at")
    return (
        landings.select("*", F.count(F.lit(1)).over(by_key).alias("_landings"),
                        F.lag("min_price").over(ordered).alias("_prev"))
        .where(F.col("_landings") >= 2)
        .select(
            "request_key", "landed_at", "offers",
            F.col("min_price").cast("decimal(12,2)").alias("min_price"),
            (F.col("min_price") - F.col("_prev")).cast("decimal(12,2)").alias("change"),
        )
    )


def cheapest_ticket_per_request(tickets: DataFrame) -> DataFrame:
    """Per request: tickets, lowest readable price, how many tickets have it
    and their shared currency (null when they differ).

    Tickets are first counted per request, price and currency (combined
    map-side), so the per-request window covers distinct prices only."""
    counted = (
        tickets.select("request_key", "devise", plain_price(F.col("prix")).alias("p"))
        .groupBy("request_key", "p", "devise")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("request_key")
    marked = counted.select(
        "*", F.sum("c").over(w).alias("n_tickets"), F.min("p").over(w).alias("min_prix")
    ).withColumn("is_min", F.coalesce(F.col("p") == F.col("min_prix"), F.lit(False)))
    per_key = marked.groupBy("request_key").agg(
        F.first("n_tickets").alias("n_tickets"),
        F.first("min_prix").alias("min_prix"),
        F.sum(F.when(F.col("is_min"), F.col("c")).otherwise(0)).alias("n_cheapest"),
        F.count_distinct(F.when(F.col("is_min"), F.col("devise"))).alias("_currencies"),
        F.sum(F.when(F.col("is_min") & F.col("devise").isNull(), F.col("c")).otherwise(0)).alias("_no_currency"),
        F.min(F.when(F.col("is_min"), F.col("devise"))).alias("_devise"),
    )
    one_currency = (F.col("_currencies") == 1) & (F.col("_no_currency") == 0)
    return per_key.select(
        "request_key",
        F.col("n_tickets").cast("bigint").alias("n_tickets"),
        F.col("min_prix").cast("decimal(12,2)").alias("min_prix"),
        F.col("n_cheapest").cast("bigint").alias("n_cheapest"),
        F.when(one_currency, F.col("_devise")).alias("devise_of_min"),
    )


def direct_vs_one_stop_price(direct: DataFrame, one_stop: DataFrame) -> DataFrame:
    """Per route and currency, the cheapest direct and one-stop ticket and the
    saving of the stopover."""
    key = ["aeroportDepart", "aeroportArrivee", "devise"]

    def cheapest(t: DataFrame, name: str) -> DataFrame:
        return (
            t.select(*key, plain_price(F.col("prix")).alias("p"))
            .where(F.col("p").isNotNull())
            .groupBy(*key)
            .agg(F.min("p").alias(name))
        )

    d, s = cheapest(direct, "min_direct"), cheapest(one_stop, "min_one_stop")
    joined = d.join(s, [d[c].eqNullSafe(s[c]) for c in key], "full").select(
        *[F.coalesce(d[c], s[c]).alias(c) for c in key], "min_direct", "min_one_stop"
    )
    return joined.select(
        *key,
        F.col("min_direct").cast("decimal(12,2)").alias("min_direct"),
        F.col("min_one_stop").cast("decimal(12,2)").alias("min_one_stop"),
        (F.col("min_direct") - F.col("min_one_stop")).cast("decimal(12,2)").alias("saving"),
    )
