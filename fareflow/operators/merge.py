"""Upserting tickets into a gold table keyed by request key.

The gold table is a ticket folder (``sources.tickets``) whose requests carry
the landing their tickets come from, also when that landing gave none.  A merge
replaces only the keys whose incoming landing is newer than (or as new as) the
stored one; merging landings in any order, or one landing twice, gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import checkpointed
from fareflow.sources import tickets as store


def merge_latest_landings(landings: DataFrame, tickets: DataFrame, path: str) -> None:
    """Merges landings (``request_key, landed_at``) and their tickets
    (``request_key, landed_at`` and ticket columns) into the gold table at
    ``path``, made if absent: per key, the latest landing wins."""
    incoming = landings.groupBy("request_key").agg(F.max("landed_at").alias("landed_at"))
    stored = store.stored_requests(landings.sparkSession, path)
    if stored is not None:
        incoming = incoming.join(stored.withColumnRenamed("landed_at", "_stored_at"), "request_key", "left").where(
            F.col("_stored_at").isNull() | (F.col("landed_at") >= F.col("_stored_at"))
        ).drop("_stored_at")
    # The winners are read from the table that is rewritten next.
    winners = checkpointed(incoming)
    store.replace_requests(winners, tickets.join(winners, ["request_key", "landed_at"], "left_semi"), path)
