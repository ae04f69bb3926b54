"""Learned recognition of place names in request text.

A token classifier is trained with Spark ML on request tokens labelled by
the dictionary matcher (a token is a place when a known city name covers
it).  Its features are the token's character trigrams and its neighbouring
words, so it generalises to place names the airport dimension does not hold
("...stad", "...heim", a word after "from") and to other languages' text.
Predicted place tokens are grouped into spans of consecutive tokens.

Training and prediction run as distributed Spark jobs (hashed features,
multinomial naive Bayes learned in one aggregation pass).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.text import tokens
from fareflow.operators import text
from fareflow.session import checkpointed

NUM_FEATURES = 1 << 16


def _trigrams(token: Column) -> Column:
    padded = F.concat(F.lit("<"), token, F.lit(">"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.concat(F.lit("c="), F.substring(padded, i, 3)))


def token_rows(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per token of each request's query (lower-cased, no lexicon),
    with ``words``: the token's features (trigrams, the word, its neighbours)."""
    # The outer array of one query makes Spark cut it into tokens once, not
    # again for each token's neighbours.
    in_context = F.transform(F.array(tokens(F.col("query"))), lambda tk: F.transform(
        tk, lambda x, i: F.struct(x.alias("t"), F.get(tk, i - 1).alias("prev"), F.get(tk, i + 1).alias("next"))
    ))
    rows = requests.select(key, F.posexplode(F.get(in_context, 0)).alias("position", "w"))
    words = F.concat(
        _trigrams(F.col("w.t")),
        F.array(
            F.concat(F.lit("w="), F.col("w.t")),
            F.concat(F.lit("p="), F.coalesce(F.col("w.prev"), F.lit("^"))),
            F.concat(F.lit("n="), F.coalesce(F.col("w.next"), F.lit("$"))),
        ),
    )
    return rows.select(key, F.col("position").cast("int").alias("position"), F.col("w.t").alias("token"),
                       words.alias("words"))


def labelled_tokens(requests: DataFrame, lexicon: DataFrame, airports: DataFrame, key: str = "request_id") -> DataFrame:
    """Token rows with ``label`` 1.0 where a known place name covers the token."""
    normalized = text.request_text_normalize(requests, lexicon, key)
    mentions = text.location_mentions(normalized, airports, key)
    covered = mentions.select(
        key, F.explode(F.sequence(F.col("position"), F.col("position") + F.col("length") - 1)).alias("position")
    ).distinct().withColumn("label", F.lit(1.0))
    return token_rows(requests, key).join(covered, [key, "position"], "left").select(
        "*", F.coalesce(F.col("label"), F.lit(0.0)).alias("_label")
    ).drop("label").withColumnRenamed("_label", "label")


def train_place_model(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fits the token classifier on labelled token rows: multinomial naive
    Bayes over hashed feature counts, learned in one aggregation pass."""
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])
    return pipeline.fit(labelled)


def predict_place_tokens(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Token rows with ``probability`` of being a place and ``is_place``."""
    scored = model.transform(rows)
    return scored.select(
        *rows.columns,
        vector_to_array("probability")[1].alias("place_probability"),
        (F.col("prediction") == 1.0).alias("is_place"),
    )


def place_spans(predicted: DataFrame, key: str = "request_id") -> DataFrame:
    """Consecutive place tokens of a request grouped into spans: ``position``
    (first token), ``length``, ``place`` (tokens joined by spaces) and the
    lowest token ``probability`` in the span."""
    places = predicted.where("is_place")
    w = Window.partitionBy(key).orderBy("position")
    starts = places.select(
        "*", F.coalesce(F.col("position") - F.lag("position").over(w) != 1, F.lit(True)).alias("_start")
    ).select("*", F.sum(F.col("_start").cast("int")).over(w).alias("_span"))
    return starts.groupBy(key, "_span").agg(
        F.min("position").alias("position"),
        F.count(F.lit(1)).cast("int").alias("length"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "token"))), lambda s: s["token"]), " ").alias("place"),
        F.min("place_probability").alias("probability"),
    ).drop("_span")


def location_entity_recognition(requests: DataFrame, lexicon: DataFrame, airports: DataFrame,
                                key: str = "request_id") -> DataFrame:
    """Trains on every request's labelled tokens and returns the place spans
    predicted in every request's query.  The labelled tokens are written once:
    training reads them several times, and prediction once more."""
    labelled = checkpointed(labelled_tokens(requests, lexicon, airports, key))
    model = train_place_model(labelled)
    return place_spans(predict_place_tokens(model, labelled.drop("label")), key)
