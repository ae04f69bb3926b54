"""Secret scans with an incremental ledger of blobs.

Every version of every path is addressed by the hash of its content.  The
ledger records which (blob, rule version) pairs have been scanned and what was
found, so a run scans each unseen blob once, however many paths hold it, and
findings are joined back to all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fareflow.session import run_folder
from fareflow.llm.storage import map_texts

FINDINGS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob string, rule_version string, findings {FINDINGS}"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: Assignments to secret-like names, access key ids and long hexadecimal runs.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)


def version_of(rules: tuple[Rule, ...]) -> str:
    """Changes with any change of the rules, which makes all blobs unseen."""
    return sha256(repr(rules).encode()).hexdigest()[:16]


def compiled(rules: tuple[Rule, ...]) -> list[tuple[Rule, re.Pattern]]:
    """Patterns ready for ``find``.  A run of one character class is asked for
    at its least length at once, which finds the same runs faster."""
    return [
        (r, re.compile(r.pattern[:-1] + f"{{{r.least},}}" if re.fullmatch(r"\[[^]]+\]\+", r.pattern) else r.pattern, re.ASCII))
        for r in rules
    ]


def find(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then in the rules' order."""
    found = [
        (m.start(), order, rule.kind, m.end())
        for order, (rule, pattern) in enumerate(rules)
        for m in pattern.finditer(text)
        if m.end(rule.group) - m.start(rule.group) >= rule.least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _ledger(versions: DataFrame, ledger: str) -> DataFrame:
    spark = versions.sparkSession
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], LEDGER)


def scan(versions: DataFrame, ledger: str, *, content: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with column ``findings`` added (null where nothing is
    found), after scanning what the ledger folder does not yet list.

    Null content counts as empty.  Repeated rows and paths each get the
    findings of their content.  New ledger entries are appended in one commit,
    so a run that fails leaves none and is simply repeated.
    """
    rule_version = version_of(rules)
    blob = F.sha2(F.coalesce(F.col(content), F.lit("")), 256)
    known = _ledger(versions, ledger).where(F.col("rule_version") == rule_version)
    unseen = (
        versions.select(blob.alias("blob"), F.coalesce(content, F.lit("")).alias("content"))
        .join(known.select("blob"), "blob", "left_anti")
        .dropDuplicates(["blob"])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = compiled(rules)
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find(text.as_py(), patterns)] for text in batch.column(1)
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([rule_version] * len(found), pa.string()), pa.array(found, kind)],
                ["blob", "rule_version", "findings"],
            )

    map_texts(unseen, search, LEDGER).write.mode("append").parquet(ledger)
    found = _ledger(versions, ledger).where((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
    found = found.select(F.col("blob").alias("_blob"), "findings")
    return versions.drop("findings").withColumn("_blob", blob).join(found, "_blob", "left").drop("_blob")


def redacted(docs: DataFrame, ledger: str | None = None, *, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``<redacted>``; rows,
    other columns and texts without secrets stay as they are."""
    # The rows travel whole, so a column named like the scan's own stays.
    rows = docs.select(F.struct("*").alias("row"))
    value = F.col("row")[text]
    found = scan(rows, ledger or run_folder(docs.sparkSession, "secret-ledger"), content=f"row.`{text}`")

    def cut(done: Column, finding: Column) -> Column:
        last = F.greatest(done["last"], finding["end"])
        before = F.substring(value, done["last"] + 1, finding["start"] - done["last"])
        fresh = F.concat(done["out"], before, F.lit("<redacted>"))
        return F.struct(F.when(finding["start"] >= done["last"], fresh).otherwise(done["out"]).alias("out"), last.alias("last"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("last"))
    clean = F.aggregate("findings", start, cut, lambda done: F.concat(done["out"], F.substring(value, done["last"] + 1, F.length(value))))
    changed = F.when(F.col("findings").isNotNull(), clean).otherwise(value)
    return found.select(*[changed.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
