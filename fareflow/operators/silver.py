"""Silver layer: one row per offer itinerary, traveller and validating airline.

The offer document nests itineraries of segments and travellers of fare
entries.  Silver unnests itineraries, travellers and validating codes, keeps
each itinerary's segment endpoints and the traveller's cabins as arrays, and
names the validating airline.  Unnesting is done with generators and the
airline name with a broadcast join against the small airline dimension, so
the whole layer is map-side: no shuffle of the offers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import bounded_broadcast

SILVER_COLUMNS = [
    "cabin", "departure", "arrival", "lastTicketingDate", "currency", "grandTotal", "company",
]


def itinerary_explode(bronze: DataFrame, keys: Sequence[str] = ("request_key",)) -> DataFrame:
    """One row per itinerary (as ``itinerary``) with the fields the tickets
    carry; a null or empty itinerary list drops the offer."""
    return bronze.select(
        *keys,
        F.explode("itineraries").alias("itinerary"),
        "travelerPricings",
        "validatingAirlineCodes",
        "lastTicketingDate",
        F.col("price.currency").alias("currency"),
        F.col("price.grandTotal").alias("grandTotal"),
    )


def nested_field_project(df: DataFrame) -> DataFrame:
    """Turns the itinerary's segments into parallel ``departure[]`` and
    ``arrival[]`` in segment order (null arrays for an itinerary without
    segments)."""
    return df.select(
        "*",
        F.col("itinerary.segments.departure").alias("departure"),
        F.col("itinerary.segments.arrival").alias("arrival"),
    ).drop("itinerary")


def traveler_fare_explode(df: DataFrame) -> DataFrame:
    """One row per traveller, keeping only that traveller's cabins in order
    (empty when the traveller has no fare entries, null when they are null)."""
    return (
        df.select("*", F.explode("travelerPricings").alias("traveler"))
        .select("*", F.col("traveler.fareDetailsBySegment.cabin").alias("cabin"))
        .drop("traveler", "travelerPricings")
    )


def validating_airline_explode(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per validating code and matching airline name, as ``company``.
    Matching is exact text; a code the dimension lacks (or a null code) drops
    the row, and a code with several names multiplies it (codes are not
    unique in the airline dimension)."""
    names = bounded_broadcast(
        airlines.select(F.col("IATA").alias("company_code"), F.col("Airline_name").alias("company"))
    )
    coded = df.select("*", F.explode("validatingAirlineCodes").alias("company_code")).drop(
        "validatingAirlineCodes"
    )
    return coded.join(names, "company_code", "inner").drop("company_code")


def silver_offers(
    bronze: DataFrame, airlines: DataFrame, keys: Sequence[str] = ("request_key",)
) -> DataFrame:
    """Offers to silver rows: itinerary, traveller, validating code and name.

    Read the offers with ``TICKET_READ_DDL`` (or any wider schema); the
    narrow schema makes the Parquet reader skip every field tickets ignore.

    Columns are ``keys`` then ``cabin, departure, arrival, lastTicketingDate,
    currency, grandTotal, company``.  Repeated offer rows repeat silver rows.
    """
    itineraries = nested_field_project(itinerary_explode(bronze, keys))
    named = validating_airline_explode(itineraries, airlines)
    return traveler_fare_explode(named).select(*keys, *SILVER_COLUMNS)
