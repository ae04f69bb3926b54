"""Gold tickets: direct and one-stop, with airport cities and airline names.

Direct tickets come from one-segment itineraries, one row per cabin entry of
each traveller, never deduplicated.  One-stop tickets come from two-segment
itineraries, deduplicated per request on the legs and fare fields before the
city lookups.  City lookups are inner joins against the broadcast airport
dimension, so an unknown code removes the ticket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.keys import key_flag
from fareflow.schemas import DIRECT_COLUMNS, ONE_STOP_COLUMNS
from fareflow.session import bounded_broadcast


def direct_filter(silver: DataFrame) -> DataFrame:
    """Itineraries of exactly one segment."""
    return silver.where(F.size("departure") == 1)


def one_stop_filter(silver: DataFrame) -> DataFrame:
    """Itineraries of exactly two segments."""
    return silver.where(F.size("departure") == 2)


def direct_leg_flatten(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per cabin entry (a null entry counts, an empty list gives none)
    with the single segment's endpoints."""
    return df.select(
        *keys,
        F.explode("cabin").alias("classe"),
        F.get(F.col("departure"), 0).alias("dep"),
        F.get(F.col("arrival"), 0).alias("arr"),
        "lastTicketingDate", "currency", "grandTotal", "company",
    )


def direct_endpoint_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Splits both endpoints into airport code and local time; drops terminals."""
    return df.select(
        *keys,
        F.col("dep.iataCode").alias("aeroportDepart"),
        F.col("dep.at").alias("dateDepart"),
        F.col("arr.iataCode").alias("aeroportArrivee"),
        F.col("arr.at").alias("dateArrivee"),
        F.col("currency").alias("devise"),
        F.col("grandTotal").alias("prix"),
        F.col("company").alias("compagnie"),
        "lastTicketingDate",
    )


def checked_airports(airports: DataFrame) -> DataFrame:
    """The airport dimension, code and city only, marked for broadcast once its
    size is checked."""
    return bounded_broadcast(airports.select("IATA", "City"))


def airport_city_join(df: DataFrame, airports: DataFrame, roles: Sequence[tuple[str, str]]) -> DataFrame:
    """For each ``(code_col, city_col)`` role, adds the City of the airport whose
    IATA equals the code exactly.  Inner joins: an unknown code removes the
    row, a null City stays null.  Every role projects the same two columns of
    one checked broadcast, so the plan ships the dimension once."""
    dim = checked_airports(airports)
    for code_col, city_col in roles:
        df = df.join(
            dim.select(F.col("IATA").alias(code_col), F.col("City").alias(city_col)),
            code_col,
            "inner",
        )
    return df


def direct_output_contract(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` then the 10 direct-ticket columns, in order."""
    return df.select(*keys, *DIRECT_COLUMNS)


def one_stop_output_contract(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` then the 13 one-stop-ticket columns, in order."""
    return df.select(*keys, *ONE_STOP_COLUMNS)


def direct_tickets(
    silver: DataFrame, airports: DataFrame, keys: Sequence[str] = ("request_key",)
) -> DataFrame:
    """Silver rows of one-segment itineraries to direct tickets: ``keys`` then
    the 10 direct columns.  N travellers give N identical rows."""
    legs = direct_endpoint_columns(direct_leg_flatten(direct_filter(silver), keys), keys)
    named = airport_city_join(
        legs, airports, [("aeroportDepart", "villeDepart"), ("aeroportArrivee", "villeArrivee")]
    )
    return direct_output_contract(named, keys)


def one_stop_leg_pick(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first cabin (null if none) and both legs' endpoints as whole structs."""
    return df.select(
        *keys,
        F.get(F.col("cabin"), 0).alias("cabin0"),
        F.get(F.col("departure"), 0).alias("dep0"),
        F.get(F.col("arrival"), 0).alias("arr0"),
        F.get(F.col("departure"), 1).alias("dep1"),
        F.get(F.col("arrival"), 1).alias("arr1"),
        "lastTicketingDate", "currency", "grandTotal", "company",
    )


def one_stop_distinct(df: DataFrame) -> DataFrame:
    """Removes repeats over the request keys, the first cabin, the four
    endpoint structs and the fare fields.  Equal offers of one request merge;
    requests never do.  The hash aggregate combines map-side first, and the
    shuffle hashes every column, so one busy request spreads over tasks."""
    return df.distinct()


def one_stop_endpoint_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Origin from the first departure, stopover from the first arrival (place
    and time), destination from the second arrival."""
    return df.select(
        *keys,
        F.col("dep0.iataCode").alias("aeroportDepart"),
        F.col("dep0.at").alias("dateDepart"),
        F.col("arr0.iataCode").alias("aeroportEscale"),
        F.col("arr0.at").alias("dateEscale"),
        F.col("arr1.iataCode").alias("aeroportArrivee"),
        F.col("arr1.at").alias("dateArrivee"),
        F.col("currency").alias("devise"),
        F.col("grandTotal").alias("prix"),
        F.col("company").alias("compagnie"),
        "lastTicketingDate",
    )


def one_stop_tickets(
    silver: DataFrame, airports: DataFrame, keys: Sequence[str] = ("request_key",)
) -> DataFrame:
    """Silver rows of two-segment itineraries to one-stop tickets: ``keys`` then
    the 13 one-stop columns."""
    legs = one_stop_distinct(one_stop_leg_pick(one_stop_filter(silver), keys))
    flat = one_stop_endpoint_columns(legs, keys)
    named = airport_city_join(
        flat,
        airports,
        [
            ("aeroportDepart", "villeDepart"),
            ("aeroportEscale", "villeEscale"),
            ("aeroportArrivee", "villeArrivee"),
        ],
    )
    return one_stop_output_contract(named, keys)


def with_key_flag(df: DataFrame, key: str = "request_key") -> DataFrame:
    """Adds ``escale``, the stopover flag written in the request key."""
    return df.withColumn("escale", key_flag(key))


def stopover_dispatch(
    silver: DataFrame, airports: DataFrame, keys: Sequence[str] = ("request_key", "escale")
) -> DataFrame:
    """Rows flagged ``"false"`` become direct tickets and rows flagged
    ``"true"`` one-stop tickets; any other flag gives none.  The result has
    ``keys`` and the 13 one-stop columns, stopover fields null on direct
    tickets.

    Both kinds come out of one pass, so the source is read once: one explode
    yields a candidate per cabin entry of a direct itinerary and one per
    one-stop itinerary, and a single aggregation removes one-stop repeats
    while counting identical direct tickets (combined map-side, so travellers
    with the same cabin travel as one row).  Direct tickets are expanded back
    to their count after the city lookups."""
    size = F.size("departure")
    is_direct = (F.col("escale") == "false") & (size == 1)
    is_one_stop = (F.col("escale") == "true") & (size == 2)
    candidates = F.when(
        is_direct, F.transform("cabin", lambda c: F.struct(F.lit(False).alias("stop"), c.alias("cabin")))
    ).when(is_one_stop, F.array(F.struct(F.lit(True).alias("stop"), F.get(F.col("cabin"), 0).alias("cabin"))))
    legs = silver.where(is_direct | is_one_stop).select(
        *keys,
        F.explode(candidates).alias("c"),
        F.get(F.col("departure"), 0).alias("dep0"),
        F.get(F.col("arrival"), 0).alias("arr0"),
        F.get(F.col("departure"), 1).alias("dep1"),
        F.get(F.col("arrival"), 1).alias("arr1"),
        "lastTicketingDate", "currency", "grandTotal", "company",
    )
    counted = legs.groupBy(*legs.columns).agg(F.count(F.lit(1)).alias("_n"))
    stop = F.col("c.stop")
    flat = counted.select(
        *keys,
        stop.alias("_stop"),
        F.when(stop, F.lit(1)).otherwise(F.col("_n")).cast("int").alias("_copies"),
        F.col("dep0.iataCode").alias("aeroportDepart"),
        F.col("dep0.at").alias("dateDepart"),
        F.when(stop, F.col("arr0.iataCode")).alias("aeroportEscale"),
        F.when(stop, F.col("arr0.at")).alias("dateEscale"),
        F.when(stop, F.col("arr1.iataCode")).otherwise(F.col("arr0.iataCode")).alias("aeroportArrivee"),
        F.when(stop, F.col("arr1.at")).otherwise(F.col("arr0.at")).alias("dateArrivee"),
        F.col("currency").alias("devise"),
        F.col("grandTotal").alias("prix"),
        F.col("company").alias("compagnie"),
        "lastTicketingDate",
    )
    named = airport_city_join(flat, airports, [("aeroportDepart", "villeDepart"), ("aeroportArrivee", "villeArrivee")])
    dim = checked_airports(airports).select(
        F.col("IATA").alias("aeroportEscale"), F.col("City").alias("villeEscale"), F.lit(True).alias("_known")
    )
    # A direct ticket has no stopover to look up; a one-stop ticket whose
    # stopover airport is unknown is removed, like any unknown code.
    with_stop = named.join(dim, "aeroportEscale", "left").where(~F.col("_stop") | F.col("_known").isNotNull())
    return with_stop.select(
        *keys, F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy"), *ONE_STOP_COLUMNS
    ).select(*keys, *ONE_STOP_COLUMNS)


def stopover_hub_ranking(one_stop: DataFrame) -> DataFrame:
    """Stopover airports ranked by one-stop tickets through them (ties by
    code), with the number of requests."""
    per_hub = one_stop.groupBy("aeroportEscale").agg(
        F.first("villeEscale").alias("villeEscale"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("request_key").alias("requests"),
    )
    # One row per stopover airport: the ranking window covers that small result.
    w = Window.orderBy(F.desc("tickets"), "aeroportEscale")
    return per_hub.select(
        F.row_number().over(w).cast("int").alias("rank"), "aeroportEscale", "villeEscale", "tickets", "requests"
    )
