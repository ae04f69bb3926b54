"""Learned place recognition: accuracy on requests held out of training."""

from pyspark.sql import functions as F

from fareflow.operators import entities, intake


def test_place_tokens_on_held_out_requests(spark, odd):
    raw = spark.read.parquet(f"{odd}/search_requests.parquet")
    requests = intake.request_intake(raw).where(F.col("query").isNotNull()).select("request_id", "query", "date")
    labelled = entities.labelled_tokens(
        requests, spark.read.parquet(f"{odd}/lexicon.parquet"), spark.read.parquet(f"{odd}/airports.parquet")
    ).cache()
    # About a fifth of the requests, chosen by a hash of their id, are held out.
    held_out = F.pmod(F.xxhash64("request_id"), F.lit(100)) < 20
    model = entities.train_place_model(labelled.where(~held_out))
    scored = entities.predict_place_tokens(model, labelled.where(held_out))
    counts = {(r.label, r.is_place): r["count"] for r in scored.groupBy("label", "is_place").count().collect()}
    tp = counts.get((1.0, True), 0)
    fp = counts.get((0.0, True), 0)
    fn = counts.get((1.0, False), 0)
    assert tp > 0
    assert tp / (tp + fp) >= 0.9
    assert tp / (tp + fn) >= 0.9
    labelled.unpersist()


def test_spans_group_consecutive_place_tokens(spark):
    # Made-up token predictions for two requests.
    rows = [(1, 0, "from", False, 0.1), (1, 1, "new", True, 0.9), (1, 2, "york", True, 0.8),
            (1, 3, "to", False, 0.2), (1, 4, "rome", True, 0.95), (2, 0, "paris", True, 0.7)]
    predicted = spark.createDataFrame(
        rows, "request_id BIGINT, position INT, token STRING, is_place BOOLEAN, place_probability DOUBLE"
    )
    got = sorted(tuple(r) for r in entities.place_spans(predicted).select(
        "request_id", "position", "length", "place", "probability").collect())
    assert got == [(1, 1, 2, "new york", 0.8), (1, 4, 1, "rome", 0.95), (2, 0, 1, "paris", 0.7)]


def test_a_query_is_cut_into_tokens_once(spark):
    requests = spark.createDataFrame([(1, "from New York"), (2, None), (3, "")], "request_id BIGINT, query STRING")
    rows = entities.token_rows(requests)
    got = sorted((r.request_id, r.position, r.token, r.words[-2], r.words[-1]) for r in rows.collect())
    assert got == [(1, 0, "from", "p=^", "n=new"), (1, 1, "new", "p=from", "n=york"), (1, 2, "york", "p=new", "n=$")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
