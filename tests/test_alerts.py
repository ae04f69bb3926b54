"""Alerts of cheaper offers, with late offers, repeats and restarts."""

from pyspark.sql import functions as F

from fareflow.functions.prices import plain_price
from fareflow.operators import search
from fareflow.plans import streams
from fareflow.streaming import alerts
from fareflow.streaming.common import run_to_end, stream_table
from fareflow.tables import read_table


def plain_alerts(accepted, offers):
    """The same from all pairs of requests and offers, one after another."""
    best = {}
    for r in search.offer_search_join(accepted, offers).select(
        "request_id", "request_key", "received_ns", "travel_date", "landed_at", F.unix_micros("landed_at").alias("at"), F.date_format("landed_at", "yyyy-MM-dd").alias("day"),
        F.col("price.currency").alias("currency"), plain_price("price.grandTotal").alias("p"),
    ).collect():
        if r.p is not None and r.currency is not None and r["at"] * 1000 >= r.received_ns and r.day <= str(r.travel_date):
            landings = best.setdefault((r.request_id, r.request_key, r.currency), {})
            landings[r.landed_at] = min(r.p, landings.get(r.landed_at, r.p))
    found = set()
    for key, landings in best.items():
        lowest = None
        for at, price in sorted(landings.items()):
            if lowest is not None and price < lowest:
                found.add((*key, at, price, lowest))
            lowest = price if lowest is None else min(lowest, price)
    return found


def test_alerts_whatever_the_order_of_arrival(spark, data_dir, scratch_dir):
    folder = str(data_dir / "sf0.01")
    accepted = search.request_resolve(*(read_table(spark, folder, t) for t in ("search_requests", "lexicon", "airports"))).where("reject_reason IS NULL").cache()
    offers = read_table(spark, folder, "offers")
    want = plain_alerts(accepted, offers)
    assert want
    assert {tuple(r) for r in streams.cheaper_offer_alerts(spark, folder).collect()} == want
    # Later landings arrive first, some twice, with a restart after each part.
    parts = [offers.where("day(landed_at) >= 20"), offers.where("day(landed_at) < 20"), offers.where("day(landed_at) < 10")]
    for i, part in enumerate(parts):
        part.write.parquet(f"{scratch_dir}/in/offers-{i}.parquet")
        run_to_end(alerts.watch_offers(stream_table(spark, f"{scratch_dir}/in", "offers"), accepted, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
    got = [tuple(r) for r in alerts.cheaper_offer_alerts(spark, f"{scratch_dir}/out").collect()]
    assert len(got) == len(set(got)) and set(got) == want
