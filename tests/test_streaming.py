"""Streaming jobs: a stream equals a batch run, and a restart or a replayed
file neither adds nor loses rows."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from fareflow.operators import merge
from fareflow.plans import gold
from fareflow.sources import landing
from fareflow.sources.tickets import stored_tickets
from fareflow.streaming import incremental, monitors
from fareflow.streaming.common import run_to_end, stream_table


def _split_files(spark, odd, folder, parts=3):
    """Writes offer_files as ``parts`` files in landing order into ``folder``."""
    files = spark.read.parquet(f"{odd}/offer_files.parquet").orderBy("landed_at", "file_name").collect()
    chunk = -(-len(files) // parts)
    names = []
    for i in range(parts):
        rows = files[i * chunk:(i + 1) * chunk]
        path = f"{folder}/offer_files-{i}.parquet"
        spark.createDataFrame(rows, "file_name STRING, landed_at TIMESTAMP, content STRING").coalesce(1) \
            .write.mode("overwrite").parquet(path + ".dir")
        part = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
        shutil.copyfile(f"{path}.dir/{part}", path)
        names.append(path)
    return names


def _batch_tickets(spark, odd):
    files = spark.read.parquet(f"{odd}/offer_files.parquet")
    docs = landing.file_offer_documents(landing.file_check(landing.latest_file_versions(files)))
    return gold.landed_tickets(docs, spark.read.parquet(f"{odd}/airlines.parquet"),
                               spark.read.parquet(f"{odd}/airports.parquet"))


def test_incremental_tickets_equal_batch_across_restart_and_replay(spark, odd, scratch_dir):
    inbox, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    os.makedirs(inbox)
    staged = f"{scratch_dir}/staged"
    os.makedirs(staged)
    paths = _split_files(spark, odd, staged)
    airlines = spark.read.parquet(f"{odd}/airlines.parquet")
    airports = spark.read.parquet(f"{odd}/airports.parquet")

    def run():
        stream = stream_table(spark, inbox, "offer_files", files_per_batch=1)
        run_to_end(incremental.incremental_tickets(stream, airlines, airports, out, ckpt))

    # First two files, stop; then the last file, restarting from the checkpoint.
    for p in paths[:2]:
        os.link(p, f"{inbox}/{os.path.basename(p)}")
    run()
    os.link(paths[2], f"{inbox}/{os.path.basename(paths[2])}")
    run()
    want = sorted(_batch_tickets(spark, odd).collect())
    assert sorted(incremental.current_tickets(spark, out).collect()) == want
    # A re-landed copy of the first file changes nothing.
    os.link(paths[0], f"{inbox}/offer_files-replay.parquet")
    run()
    assert sorted(incremental.current_tickets(spark, out).collect()) == want


def test_landing_dedup_survives_restart(spark, odd, scratch_dir):
    inbox, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    os.makedirs(inbox)
    staged = f"{scratch_dir}/staged"
    os.makedirs(staged)
    paths = _split_files(spark, odd, staged, parts=2)
    for i, p in enumerate(paths + [paths[0]]):
        os.link(p, f"{inbox}/offer_files-{i}x.parquet")
        run_to_end(monitors.landing_dedup_stream(stream_table(spark, inbox, "offer_files"), out, ckpt))
    got = monitors.landing_dedup_result(spark, out)
    want = spark.read.parquet(f"{odd}/offer_files.parquet").distinct()
    assert sorted(got.collect()) == sorted(want.collect())


def test_latest_landing_merge_is_order_free_and_idempotent(spark, small, scratch_dir):
    offers = spark.read.parquet(f"{small}/offers.parquet")
    airlines = spark.read.parquet(f"{small}/airlines.parquet")
    airports = spark.read.parquet(f"{small}/airports.parquet")
    tickets = gold.landed_tickets(offers, airlines, airports, extra_keys=("landed_at",))
    landings = offers.select("request_key", "landed_at").distinct()
    median = sorted(r.landed_at for r in landings.collect())[landings.count() // 2]
    late, early = landings.where(F.col("landed_at") >= median), landings.where(F.col("landed_at") < median)

    def merged(order, path):
        for part in order:
            merge.merge_latest_landings(part, tickets.join(part, ["request_key", "landed_at"], "left_semi"), path)
        return sorted(stored_tickets(spark, path).collect(), key=repr)

    a = merged([early, late], f"{scratch_dir}/a")
    b = merged([late, early, late], f"{scratch_dir}/b")
    assert a == b
    one = merged([landings], f"{scratch_dir}/c")
    assert a == one


def test_route_demand_windows_equal_batch_counts(spark, small):
    """The streamed sliding-window demand equals counting accepted requests
    directly: each request falls in the four 24-hour windows (six-hour steps)
    that contain its arrival."""
    import datetime as dt
    from collections import Counter

    from fareflow.plans import requests as request_jobs
    from fareflow.plans import streams

    six_hours = 6 * 3600 * 10**6
    want = Counter()
    for r in request_jobs.request_resolve(spark, small).collect():
        if r.reject_reason is not None:
            continue
        micros = r.received_ns // 1000
        last = micros - micros % six_hours
        for k in range(4):
            start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=last - k * six_hours)
            want[(start, r.origin)] += 1
    got = {(r.window_start, r.origin): r.requests for r in streams.route_demand_sliding_windows(spark, small).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("lateness, pairs", [("1 hour", [1]), ("6 hours", [1, 2]), (None, [1, 2])])
def test_messages_meet_landings_that_arrive_in_a_later_batch(spark, scratch_dir, lateness, pairs):
    """The second batch is three hours behind the first."""
    inbox, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for number, hour in ((1, 12), (2, 9)):
        sent, landed = (f"TIMESTAMP '2024-05-01 {hour:02}:{minute}:00'" for minute in (30, 10))
        spark.sql(f"""SELECT {number}L AS message_id, {sent} AS sent_at, '{{"filename": "f{number}"}}' AS body""") \
            .write.parquet(f"{inbox}/job_messages-{number}.parquet")
        spark.sql(f"SELECT 'f{number}' AS file_name, {landed} AS landed_at, '[]' AS content") \
            .write.parquet(f"{inbox}/offer_files-{number}.parquet")
        run_to_end(monitors.message_landing_join_stream(
            stream_table(spark, inbox, "job_messages"), stream_table(spark, inbox, "offer_files"), out, ckpt,
            **({"lateness": lateness} if lateness else {}),
        ))
    assert sorted(r.message_id for r in monitors.message_landing_result(spark, out).collect()) == pairs
