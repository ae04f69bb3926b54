"""The operators applied to whole tables of a folder.

Each job is a function ``(spark, folder) -> DataFrame`` that keeps ids, counts
and digests of what its operator returns, not the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import decontamination, html, neighbours, packing, secrets, sharding, simhash, tokenfiles, toxicity, warc
from fareflow.llm.tokenizing import tokenizer_path
from fareflow.session import run_folder

SHARDS = 24
TOXIC_FROM = 0.7
PACKING_END_ID = 0
FILE_END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each kind in every document, and where they are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan(docs, run_folder(spark, "secret-ledger"))
    findings = F.coalesce("findings", F.array().cast(secrets.FINDINGS))
    kinds = F.transform(findings, lambda f: f["kind"])
    number = [
        (F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in secrets.RULES
    ]
    spans = F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", *number, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands in benchmark items, and in which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_passages(docs, _table(spark, folder, "benchmark"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "passages.n_words", hit.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("passages.items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = html.extracted(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return packing.packed(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), PACKING_END_ID)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, shards of nearly equal bytes."""
    rows = sharding.sharded(_table(spark, folder, "documents"), SHARDS)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def _remainder(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def toxicity_machine(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.Machine:
    """Trained on labelled documents, without the third held out for tests."""
    return toxicity.train(docs, _table(spark, folder, "labels"), usable=_remainder() != 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; held_out marks those never trained on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = toxicity.scored(docs, toxicity_machine(spark, folder, docs))
    held_out = F.coalesce(_remainder() == 1, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document in compressed token files."""
    read = tokenfiles.store_tokens(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), FILE_END_ID)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive record of every page: a response, or a revisit of an equal one."""
    return warc.archived(_table(spark, folder, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
