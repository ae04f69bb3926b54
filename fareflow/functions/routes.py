"""Route of an offer, read from its first itinerary."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions.prices import plain_price


def first_segments() -> Column:
    """Segments of the first itinerary (null when there is none)."""
    return F.get(F.col("itineraries"), 0).getField("segments")


def route_origin() -> Column:
    """First itinerary's first segment departure code."""
    return F.get(first_segments(), 0).getField("departure").getField("iataCode")


def route_destination() -> Column:
    """First itinerary's last segment arrival code."""
    segs = first_segments()
    return F.get(segs, F.size(segs) - 1).getField("arrival").getField("iataCode")


def has_route() -> Column:
    """True when the first itinerary has at least one segment."""
    return F.coalesce(F.size(first_segments()) > 0, F.lit(False))


def first_departure_at() -> Column:
    """Local departure time text of the first flown segment."""
    return F.get(first_segments(), 0).getField("departure").getField("at")


def departure_date() -> Column:
    """Date in the first 10 characters of the first departure time, or null."""
    return F.try_to_date(F.substring(first_departure_at(), 1, 10), "yyyy-MM-dd")


def offer_price() -> Column:
    """``price.grandTotal`` as DECIMAL(12,2) when it is a plain decimal number."""
    return plain_price(F.col("price.grandTotal"))


def with_route(offers):
    """Offers that have a route, with ``origin``, ``destination``, ``currency`` and ``price``."""
    return offers.where(has_route()).select(
        "*",
        route_origin().alias("origin"),
        route_destination().alias("destination"),
        F.col("price.currency").alias("currency"),
        offer_price().alias("price_value"),
    )
