"""The ticket service answers messages from stored files, whatever comes first."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from fareflow.functions.keys import key_flag
from fareflow.plans import gold
from fareflow.sources import landing
from fareflow.sources.tickets import stored_requests, stored_tickets
from fareflow.streaming import incremental
from fareflow.streaming.common import run_to_end, stream_table
from fareflow.streaming.service import ticket_service


def test_messages_are_answered_once_their_file_is_there(spark, odd, scratch_dir):
    airlines, airports = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("airlines", "airports"))
    files = landing.latest_file_versions(spark.read.parquet(f"{odd}/offer_files.parquet"))
    tickets = gold.landed_tickets(landing.file_offer_documents(landing.file_check(files)), airlines, airports)
    want = {}
    for row in tickets.collect():
        want.setdefault(row.request_key, []).append(tuple(row))
    first, second = sorted(want)[:2]
    texts = {r.file_name: r for r in files.select("*", key_flag(F.col("file_name")).alias("flag")).collect()}
    inbox, stored, out = f"{scratch_dir}/in", f"{scratch_dir}/files", f"{scratch_dir}/out"
    os.makedirs(stored)

    def send(number, keys):
        # Made-up job messages.
        rows = [(number * 10 + i, datetime(2026, 1, 1), json.dumps({"filename": k, "escale": texts[k].flag})) for i, k in enumerate(keys)]
        ddl = "message_id BIGINT, sent_at TIMESTAMP, body STRING"
        spark.createDataFrame(rows, ddl).write.parquet(f"{inbox}/job_messages-{number}.parquet")

    def store(key, text):
        with open(f"{stored}/{key}", "w", encoding="utf-8", newline="") as f:
            f.write(text)

    def answers(checkpoint="checkpoint"):
        messages = stream_table(spark, inbox, "job_messages")
        run_to_end(ticket_service(messages, stored, airlines, airports, out, f"{scratch_dir}/{checkpoint}"))
        return sorted(map(tuple, stored_tickets(spark, out).select(*gold.TICKET_FILE_COLUMNS).collect()), key=repr)

    store(first, texts[first].content)
    send(1, [first, second])
    assert answers() == sorted(want[first], key=repr)
    store(second, texts[second].content)
    both = sorted(want[first] + want[second], key=repr)
    assert answers() == both
    assert answers("second-checkpoint") == both
    # The first request's file now holds no offer, and its message is sent again.
    store(first, "[]")
    send(2, [first])
    assert answers() == sorted(want[second], key=repr)
    assert {r.request_key for r in stored_requests(spark, out).collect()} == {first, second}


def test_versions_landed_at_the_same_time_are_ordered_by_content(spark, odd, scratch_dir):
    airlines, airports = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("airlines", "airports"))
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    batches = [[("a", late, "[]"), ("b", late, "[]")], [("a", late, "[{}]"), ("b", early, "[{}]")], [("a", late, "[]")]]
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "file_name STRING, landed_at TIMESTAMP, content STRING")
        incremental.process_landed_files(batch, airlines, airports, scratch_dir, i)
    got = {r.file_name: (r.batch_id, r.n_offers) for r in incremental.completed_files(spark, scratch_dir).collect()}
    assert got == {"a": (1, 1), "b": (0, 0)}
