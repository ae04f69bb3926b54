"""Standing searches: an accepted request hears of every matching offer that is
cheaper than all before it, until the day of travel.

Offers arrive as a stream.  Each micro-batch stores the lowest price that every
request could have had at each landing, under its batch id, so a replayed batch
replaces its own rows.  Alerts follow from those quotes in the order of landing,
not of arrival, so an offer that arrives late, twice or after a restart leaves
the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions import routes
from fareflow.functions.timeparts import utc_date
from fareflow.operators.search import offer_search_join
from fareflow.streaming.common import batch_sink, overwrite_batch

QUOTES_DDL = (
    "request_id BIGINT, request_key STRING, currency STRING, landed_at TIMESTAMP, price DECIMAL(12,2), batch_id BIGINT"
)
SEARCH = ["request_id", "request_key", "currency"]


def matching_quotes(accepted: DataFrame, offers: DataFrame) -> DataFrame:
    """The lowest price of every landing for each request of ``accepted`` that
    its offers match, per currency.  Landings before the request or after the
    UTC day of travel don't count, nor do offers without price or currency."""
    searches = accepted.select(
        "request_id", "request_key", "received_ns", "origin_code", "destination_code", "travel_date", "nbPassengers"
    )
    in_time = (F.unix_micros("landed_at") * 1000 >= F.col("received_ns")) & (utc_date("landed_at") <= F.col("travel_date"))
    quotes = offer_search_join(searches, offers).where(in_time).select(
        "request_id", "request_key", F.col("price.currency").alias("currency"), "landed_at", routes.offer_price().alias("price")
    )
    return quotes.where("currency IS NOT NULL AND price IS NOT NULL").groupBy(*SEARCH, "landed_at").agg(F.min("price").alias("price"))


def watch_offers(offers_stream: DataFrame, accepted: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Starts the search of all ``accepted`` requests over a stream of landed
    offers; see :func:`cheaper_offer_alerts`."""
    return batch_sink(
        offers_stream, checkpoint,
        lambda batch, batch_id: overwrite_batch(matching_quotes(accepted, batch), output, batch_id),
    )


def cheaper_offer_alerts(spark: SparkSession, output: str) -> DataFrame:
    """One row for each landing at which a request's lowest price fell below all
    earlier ones: ``request_id, request_key, currency, landed_at, price,
    previous_price``.  The first price found is no alert."""
    quotes = spark.read.schema(QUOTES_DDL).parquet(output).groupBy(*SEARCH, "landed_at").agg(F.min("price").alias("price"))
    earlier = Window.partitionBy(*SEARCH).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    return quotes.withColumn("previous_price", F.min("price").over(earlier)).where("price < previous_price").select(
        *SEARCH, "landed_at", "price", "previous_price"
    )
