"""Chat training texts from trees of replies.

A message answers another one, so a conversation that was taken up several
times is a tree.  Its branches, the paths from a root to each message without
an answer, are ranked by the mean score of their messages, and the best ones are
written out as one text each.

Paths are found by self-joins that double their reach: after k rounds every
message knows its ancestor 2^k steps up and the scores between.  Walking the
same steps back down from the chosen ends gives each of their messages once.

A text marks where each turn begins and ends.  Marks that occur inside a
message are escaped, so the turns can be read back exactly, and the spans of
the assistant's words say where a loss applies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.ranks import in_order
from fareflow.llm.storage import map_texts, written

BEGIN, END = "<s>", "</s>"
#: Strings with a meaning to models and templates; none of them is left inside a message.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|")
LEARNT_ROLES = ("assistant",)

# A control string is escaped by a backslash after its first character; one that
# holds backslashes there already gets one more.
_RESTS = "|".join(sorted({re.escape(c[1:]) for c in CONTROL}))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
_TURN = re.compile(rf"{re.escape(BEGIN)}([^\n]*)\n(.*?){re.escape(END)}", re.DOTALL)

FORMATTED = "text string, loss array<struct<start: bigint, end: bigint>>"


def escaped(text: str) -> str:
    """``text`` without control strings; :func:`unescaped` gives it back."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """(text, loss spans) of turns, each a role and a message.  Spans count code
    points, end exclusive."""
    parts, spans, at = [], [], 0
    for role, message in turns:
        name = escaped(role).replace("%", "%25").replace("\n", "%0A")
        head, body = f"{BEGIN}{name}\n", escaped(message)
        if role in LEARNT_ROLES:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def turns_of(text: str) -> list[tuple[str, str]]:
    """The turns that :func:`formatted` made ``text`` from."""
    return [(unescaped(role.replace("%0A", "\n").replace("%25", "%")), unescaped(body)) for role, body in _TURN.findall(text)]


def learnt(text: str, spans: list[tuple[int, int]]) -> str:
    """The messages under the loss spans, as they were said."""
    return "".join(unescaped(text[a:b]) for a, b in spans)


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as reply trees of one
    branch: ``tree, id, parent, role, text, score``.  Turns come in the order of
    ``turn``, nulls first, then of role and text; null roles and texts are
    empty."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    lines = in_order(conversations.select("conv_id", "turn", *said), "conv_id", ["turn", "role", "text"], "id")
    before = lines.select((F.col("id") + 1).alias("next"), F.col("id").alias("parent"), F.col("conv_id").alias("same"))
    follows = (F.col("id") == F.col("next")) & F.col("conv_id").eqNullSafe(F.col("same"))
    links = lines.select("conv_id", "id").join(before, follows, "left").select(F.col("id").alias("child"), "parent")
    return lines.join(links, F.col("id") == F.col("child")).select(
        F.col("conv_id").alias("tree"), "id", "parent", "role", "text", F.lit(0.0).alias("score")
    )


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, branch, rank, id, back): the messages of the ``branches`` best
    root-to-leaf paths of every tree.  ``branch`` is the last message's id and
    ``back`` counts the steps from it.

    Paths rank by mean score, null scores counting 0, then by the smaller id.
    An answer to a message that is missing begins a path of its own; answers
    that run in a circle have no first message and belong to no path.
    """
    nodes = messages.select("tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")).where("id IS NOT NULL")
    answers, begin = nodes.where("parent IS NOT NULL"), F.lit(1).cast("long").alias("length")
    known = nodes.select(F.col("id").alias("up"))
    found = F.col("parent") == F.col("up")
    first = nodes.where("parent IS NULL").unionByName(answers.join(known, found, "left_anti"))
    # Whoever has no ancestor left to reach is done; only the others go on.
    done = written(first.select("tree", "id", F.col("score").alias("total"), begin), "reply-roots")
    moving = written(answers.join(known, found).select("tree", "id", "up", F.col("score").alias("total"), begin), "reply-steps")
    steps: list[DataFrame] = []
    longest = nodes.count()
    # An ancestor more steps up than there are messages means a circle.
    while 1 << len(steps) <= longest and not moving.isEmpty():
        steps.append(moving.select(F.col("id").alias("from"), "up"))
        every = done.withColumn("up", F.lit(None).cast(nodes.schema["id"].dataType)).unionByName(moving)
        above = every.select(F.col("id").alias("at"), F.col("up").alias("higher"), F.col("total").alias("more"), F.col("length").alias("further"))
        doubled = written(moving.join(above, F.col("up") == F.col("at")).select(
            "tree", "id", F.col("higher").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("length") + F.col("further")).alias("length"),
        ), "reply-steps")
        done = done.unionByName(doubled.where("up IS NULL").drop("up"))
        moving = doubled.where("up IS NOT NULL")
    leaves = nodes.join(answers.select(F.col("parent").alias("answered")), F.col("id") == F.col("answered"), "left_anti").select(F.col("id").alias("leaf"))
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "id")
    ends = done.join(leaves, F.col("id") == F.col("leaf"), "left_semi")
    chosen = ends.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    paths = chosen.select("tree", F.col("id").alias("branch"), "rank", "id", F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(steps))):
        own = F.struct("id", "back")
        higher = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("id"), (F.col("back") + (1 << k)).alias("back")))
        both = paths.join(steps[k], F.col("id") == F.col("from"), "left").select("tree", "branch", "rank", F.explode(F.array_compact(F.array(own, higher))).alias("m"))
        paths = written(both.select("tree", "branch", "rank", "m.id", "m.back"), "reply-paths")
    return paths


def chat_texts(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, branch, rank, text, loss): the best branches of every reply tree
    (``tree, id, parent, role, text, score``; ids are unique over all trees),
    each written out as one conversation.  ``loss`` holds the spans of the
    assistant's words.  Null roles and texts are empty; see
    :func:`best_branches` for the order and for broken trees."""
    paths = best_branches(messages, branches)
    said = messages.select(F.col("id").alias("said"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    turns = paths.join(said, F.col("id") == F.col("said")).groupBy("tree", "branch", "rank").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("place"), "role", "text"))).alias("turns")
    )
    kinds = ", ".join(f"{c} {turns.schema[c].dataType.simpleString()}" for c in ("tree", "branch", "rank"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, losses = [], []
            for turns in batch.column(3):
                text, spans = formatted([(t["role"], t["text"]) for t in turns.as_py()])
                texts.append(text)
                losses.append([{"start": a, "end": b} for a, b in spans])
            loss = pa.array(losses, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string()), loss], ["tree", "branch", "rank", "text", "loss"])

    return map_texts(turns.select("tree", "branch", "rank", "turns"), write, f"{kinds}, {FORMATTED}")
