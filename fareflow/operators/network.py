"""Segment-level views of offers: connections, layovers, durations, fare
entries per segment, codeshares and the route network.

Segments are unnested with their positions (``posexplode``), which keeps the
work map-side; pairs of consecutive segments are read from the same
itinerary array by index, never by a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions import routes
from fareflow.functions.durations import iso_duration_minutes, minutes_between_clocks

MAX_HOPS = 3


def itineraries(offers: DataFrame) -> DataFrame:
    """One row per offer row and itinerary: ``request_key, offer_id,
    itinerary_index, segments`` (the segment array)."""
    return offers.select(
        "request_key", F.col("id").alias("offer_id"),
        F.posexplode("itineraries").alias("itinerary_index", "itinerary"),
    ).select(
        "request_key", "offer_id", F.col("itinerary_index").cast("int").alias("itinerary_index"),
        F.col("itinerary.segments").alias("segments"), F.col("itinerary.duration").alias("duration"),
    )


def connections(offers: DataFrame) -> DataFrame:
    """One row per pair of consecutive segments (j, j+1) of an itinerary, with
    the landing ``arr`` of j and the take-off ``dep`` of j+1."""
    segs = F.col("segments")
    pairs = F.transform(
        F.slice(segs, 1, F.greatest(F.size(segs) - 1, F.lit(0))),
        lambda s, j: F.struct(j.alias("j"), s["arrival"].alias("arr"), F.get(segs, j + 1)["departure"].alias("dep")),
    )
    return itineraries(offers).select(
        "request_key", "offer_id", "itinerary_index", F.explode(pairs).alias("c")
    ).select(
        "request_key", "offer_id", "itinerary_index",
        F.col("c.j").cast("int").alias("connection_index"), "c.arr", "c.dep",
    )


def airport_change_connections(offers: DataFrame) -> DataFrame:
    """Connections landing at one airport and leaving from another."""
    c = connections(offers)
    arr, dep = F.col("arr.iataCode"), F.col("dep.iataCode")
    return c.where(arr.isNotNull() & dep.isNotNull() & (arr != dep)).select(
        "request_key", "offer_id", "itinerary_index", "connection_index",
        arr.alias("arrival_code"), dep.alias("departure_code"),
    )


def layover_durations(offers: DataFrame) -> DataFrame:
    """Minutes between landing and the next take-off at every connection, only
    when both happen at the same airport (local clocks are never compared
    across airports)."""
    c = connections(offers)
    same = F.coalesce(F.col("arr.iataCode") == F.col("dep.iataCode"), F.lit(False))
    return c.select(
        "request_key", "offer_id", "itinerary_index", "connection_index",
        F.col("arr.iataCode").alias("airport"),
        F.when(same, minutes_between_clocks(F.col("dep.at"), F.col("arr.at"))).alias("layover_minutes"),
    )


def itinerary_durations(offers: DataFrame) -> DataFrame:
    """Segment count and ISO-8601 duration in minutes of every itinerary."""
    return itineraries(offers).select(
        "request_key", "offer_id", "itinerary_index",
        F.size("segments").cast("int").alias("segments"),
        iso_duration_minutes(F.col("duration")).alias("duration_minutes"),
    )


def segment_fare_flatten(offers: DataFrame) -> DataFrame:
    """Every flown segment with every traveller's fare entry for it, matched
    by segment id (first matching entry; nulls when none)."""
    its = offers.select(
        "request_key", F.col("id").alias("offer_id"), "travelerPricings",
        F.posexplode("itineraries").alias("itinerary_index", "itinerary"),
    )
    segs = its.select(
        "request_key", "offer_id", "travelerPricings",
        F.col("itinerary_index").cast("int").alias("itinerary_index"),
        F.explode("itinerary.segments").alias("s"),
    )
    rows = segs.select(
        "request_key", "offer_id", "itinerary_index", "s", F.explode("travelerPricings").alias("t")
    )
    entry = F.get(F.filter("t.fareDetailsBySegment", lambda f: f["segmentId"] == F.col("s.id")), 0)
    return rows.select(
        "request_key", "offer_id", "itinerary_index",
        F.col("s.id").alias("segment_id"),
        F.col("t.travelerId").alias("traveller_id"),
        F.col("t.travelerType").alias("traveller_type"),
        F.col("s.departure.iataCode").alias("departure_code"),
        F.col("s.departure.at").alias("departure_at"),
        F.col("s.arrival.iataCode").alias("arrival_code"),
        F.col("s.arrival.at").alias("arrival_at"),
        F.col("s.carrierCode").alias("carrier"),
        entry["cabin"].alias("cabin"),
        entry["class"].alias("fare_class"),
        entry["includedCheckedBags"]["quantity"].alias("checked_bags"),
    )


def cabin_mix_by_route(offers: DataFrame) -> DataFrame:
    """Share of each cabin among all fare entries offered on a route."""
    travellers = offers.where(routes.has_route()).select(
        routes.route_origin().alias("origin"),
        routes.route_destination().alias("destination"),
        F.explode("travelerPricings").alias("t"),
    )
    entries = travellers.select(
        "origin", "destination", F.explode("t.fareDetailsBySegment").alias("f")
    ).select("origin", "destination", F.col("f.cabin").alias("cabin"))
    counted = entries.groupBy("origin", "destination", "cabin").agg(F.count(F.lit(1)).alias("entries"))
    route = Window.partitionBy("origin", "destination")
    return counted.select(
        "origin", "destination", "cabin", "entries",
        (F.col("entries") / F.sum("entries").over(route)).alias("share"),
    )


def flown_segments(offers: DataFrame, *cols: str) -> DataFrame:
    """One row per segment of every itinerary, as ``s``, with ``cols`` kept."""
    return offers.select(*cols, F.explode("itineraries").alias("i")).select(
        *cols, F.explode("i.segments").alias("s")
    )


def codeshare_share(offers: DataFrame) -> DataFrame:
    """Per first validating code: flown segments and those flown by another carrier.
    A code whose offers have no segments keeps its row, with a null share."""
    carriers = F.flatten(F.transform("itineraries", lambda i: F.coalesce(i["segments"]["carrierCode"], F.array().cast("array<string>"))))
    rows = offers.select(
        F.get(F.col("validatingAirlineCodes"), 0).alias("code"),
        F.coalesce(carriers, F.array().cast("array<string>")).alias("carriers"),
    ).where(F.col("code").isNotNull())
    own = F.size(F.filter("carriers", lambda c: F.coalesce(c == F.col("code"), F.lit(False))))
    per_code = rows.groupBy("code").agg(
        F.sum(F.size("carriers")).alias("segments"), F.sum(F.size("carriers") - own).alias("other_carrier")
    )
    share = F.when(F.col("segments") > 0, F.col("other_carrier") / F.col("segments"))
    return per_code.select("code", "segments", "other_carrier", share.alias("share"))


def network_edges(offers: DataFrame) -> DataFrame:
    """Distinct directed edges ``src -> dst`` of every flown segment."""
    return (
        flown_segments(offers)
        .select(F.col("s.departure.iataCode").alias("src"), F.col("s.arrival.iataCode").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def connection_reachability(offers: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Pairs of different airports joined by 1 to ``max_hops`` consecutive
    edges, with the fewest edges needed.

    Breadth-first: each round extends only the pairs first reached in the
    previous round (a shortest path to a pair at distance k passes through a
    pair at distance k - 1), and keeps only pairs not reached before.  Every
    frontier is a set of distinct airport pairs, so its size is bounded by the
    number of airport pairs, not by the number of offers."""
    edges = network_edges(offers)
    reached = edges.where(F.col("src") != F.col("dst")).select(
        F.col("src").alias("source"), F.col("dst").alias("target"), F.lit(1).alias("min_segments")
    )
    frontier = reached.select("source", "target")
    for hop in range(2, max_hops + 1):
        step = (
            frontier.alias("f")
            .join(edges.alias("e"), F.col("f.target") == F.col("e.src"))
            .select(F.col("f.source").alias("source"), F.col("e.dst").alias("target"))
            .where(F.col("source") != F.col("target"))
            .distinct()
        )
        new = step.join(reached.select("source", "target"), ["source", "target"], "left_anti")
        reached = reached.unionByName(new.select("source", "target", F.lit(hop).alias("min_segments")))
        frontier = new
    return reached.select("source", "target", F.col("min_segments").cast("int").alias("min_segments"))
