"""Repairing the structure of conversations at the lowest cost.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn, or no turn at all.  Turns can be kept, given the other role,
deleted or inserted, each at a price; a turn that is blank or repeats an
earlier one must go, and one that breaks off costs extra if it stays.

The cheapest edits of a conversation are found depth first, by branch and
bound.  Suffix bounds say what the remaining turns cost at least; a quick
descent along them gives the first incumbent; and for every turn and state the
cheapest way there is remembered, so that worse prefixes end at once.  Edits
are tried in the order of their letters, so the first of several equally cheap
repairs is the one whose letters sort first.

Only one letter pair for each turn goes into that search.  Texts stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.ranks import in_order
from fareflow.llm.storage import written

# Edits, as they stand in an audit.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# Faults of a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# Where a conversation stands: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
LEGAL_NEIGHBOURS = ("su", "ua", "au")
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Turns whose letters are gathered before a conversation is put together.
RUN = 4096

VISIBLE = r"[^\x20\x09-\x0D]"


def next_turn(state: int) -> tuple[int, str]:
    """The state after the next user or assistant turn, and its initial."""
    return (ASSISTANT, "a") if state == USER else (USER, "u")


def edits(turns: str, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, next turn, next state) of all edits possible before or at
    turn ``i``, in the order of their letters.  ``turns`` holds two letters for
    each turn, its role's initial and its fault."""
    after, awaited = next_turn(state)
    left = 2 * i < len(turns)
    if left:
        yield DELETE, DELETE_COST, i + 1, state
    yield INSERT, INSERT_COST, i, after
    if left:
        initial, fault = turns[2 * i], turns[2 * i + 1]
        if fault in (BLANK, DUPLICATE):
            return
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if state == START and initial == "s":
            yield KEEP, extra, i + 1, SYSTEM
        if initial == awaited:
            yield KEEP, extra, i + 1, after
        else:
            yield REROLE, REROLE_COST + extra, i + 1, after


def suffix_bounds(turns: str) -> list[tuple[int, ...]]:
    """What the turns from each one on cost at least, by state.  The end may
    leave a pair open here, so no repair is cheaper."""
    bounds = [(0, 0, 0, 0)]
    for i in range(len(turns) - 2, -1, -2):
        initial, fault = turns[i], turns[i + 1]
        first, _, user, other = (DELETE_COST + c for c in bounds[-1])
        if fault not in (BLANK, DUPLICATE):
            _, rest, after_user, after_assistant = (c + TRUNCATED_COST * (fault == TRUNCATED) for c in bounds[-1])
            asked = after_user + REROLE_COST * (initial != "u")
            first, other = min(first, asked, rest if initial == "s" else asked), min(other, asked)
            user = min(user, after_assistant + REROLE_COST * (initial != "a"))
        first, user, other = min(first, user + INSERT_COST), min(user, other + INSERT_COST), min(other, user + INSERT_COST)
        bounds.append((first, other, user, other))
    return bounds[::-1]


def cheapest_repair(turns: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest edits that leave a sound conversation;
    of equally cheap ones those whose audit sorts first."""
    bounds, end = suffix_bounds(turns), len(turns) // 2

    def least(cost: int, i: int, state: int) -> int:
        return cost + bounds[i][state]

    i, state, best, audit = 0, START, 0, []
    while i < end or state not in ENDS:
        edit, cost, i, state = min(edits(turns, i, state), key=lambda e: least(*e[1:]))
        best += cost
        audit.append(edit)
    incumbent, limit = (best, "".join(audit)), best
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, START, 0, None)]
    while stack:
        i, state, cost, path = stack.pop()
        # An earlier way here that cost no more also sorts before this one.
        if least(cost, i, state) > limit or cost >= reached.get((i, state), cost + 1):
            continue
        reached[i, state] = cost
        if i == end and state in ENDS:
            letters = []
            while path:
                path, letter = path
                letters.append(letter)
            incumbent = min(incumbent, (cost, "".join(reversed(letters))))
            limit = cost - 1
            continue
        further = [(j, to, cost + price, (path, edit)) for edit, price, j, to in edits(turns, i, state)]
        stack += reversed(further)
    return incumbent


def illegal_neighbours(turns: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    initials = turns[::2]
    return sum(initials[i : i + 2] not in LEGAL_NEIGHBOURS for i in range(len(initials) - 1))


class Repair(NamedTuple):
    """``report`` has one row for each conversation: ``conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit``.  ``turns`` holds the repaired
    conversations: ``conv_id, place`` (from 0), ``role, text``."""

    report: DataFrame
    turns: DataFrame


def faults(lines: DataFrame) -> DataFrame:
    """``lines`` (conv_id, turn, role, text, position) as ``conv_id, turn,
    position`` and ``code``, the turn's two letters for :func:`edits`."""
    same = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    marked = lines.select(
        "conv_id", "turn", "position", F.substring("role", 1, 1).alias("initial"), same.alias("same"),
        (~F.col("text").rlike(VISIBLE)).alias("blank"), (~F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
    )
    seen = marked.groupBy("conv_id", "same").agg(F.min("position").alias("first"))
    first = marked.join(seen.select("first"), F.col("position") == F.col("first"), "left")
    fault = F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?")
    return first.select("conv_id", "turn", "position", F.concat(initial, fault).alias("code"))


def repaired(conversations: DataFrame) -> Repair:
    """The cheapest sound form of every conversation, a table of ``conv_id,
    turn, role, text``.

    Turns are taken in the order of ``turn``, nulls first, then by role and
    text.  A null role or text counts as one space.  Gaps are the turn numbers
    missing between the lowest and the highest.  Rows without a conv_id form one
    conversation.  Further columns are ignored.
    """
    space = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    lines = in_order(conversations.select("conv_id", "turn", *space), "conv_id", ["turn", "role", "text"])
    codes = faults(lines)
    run = codes.groupBy("conv_id", F.floor(F.col("position") / RUN).alias("run")).agg(
        F.min("position").alias("first"), F.array_sort(F.collect_list(F.struct("position", "code"))).alias("c")
    ).select("conv_id", F.struct("first", F.array_join("c.code", "").alias("codes")).alias("run"))
    whole = run.groupBy("conv_id").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    whole = whole.select("conv_id", F.array_min("runs.first").alias("first"), F.array_join("runs.codes", "").alias("codes"))
    kind = lines.schema["conv_id"].dataType.simpleString()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turns in batch["codes"].to_pylist():
                found = turns[1::2]
                rows.append((*(found.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal_neighbours(turns), *cheapest_repair(turns)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["first"], *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.string())],
                ["conv_id", "first", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
            )

    counts = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    solved = written(whole.mapInArrow(solve, f"conv_id {kind}, first bigint, {counts}"), "conversation-repairs")
    gap = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = codes.groupBy(F.col("conv_id").alias("_id")).agg(F.coalesce(gap, F.lit(0)).cast("long").alias("gaps"))
    report = solved.join(gaps, F.col("conv_id").eqNullSafe(F.col("_id")))
    return Repair(
        report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
        _edited(solved, lines, kind),
    )


def _edited(solved: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """The turns that remain or come in, put together from audits and texts."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "place", "source", "new_role"]
        for batch in batches:
            for key, first, audit in zip(*batch.columns, strict=True):
                audit, rows, source = audit.as_py(), [], first.as_py()
                left = len(audit) - audit.count(DELETE)
                for edit in audit:
                    if edit != DELETE:
                        # The last turn is the assistant's, and roles take turns before it.
                        due = ROLES[ASSISTANT if (left - len(rows)) % 2 else USER]
                        rows.append((len(rows), None if edit == INSERT else source, None if edit == KEEP else due))
                    source += edit != INSERT
                place, origin, role = zip(*rows, strict=True) if rows else ((), (), ())
                ids = pa.array([key.as_py()] * len(rows), batch.schema.types[0])
                yield pa.RecordBatch.from_arrays([ids, pa.array(place, pa.int64()), pa.array(origin, pa.int64()), pa.array(role, pa.string())], names)

    kept = solved.select("conv_id", "first", "audit").mapInArrow(apply, f"conv_id {kind}, place bigint, source bigint, new_role string")
    return kept.join(lines.select("position", "role", "text"), F.col("source") == F.col("position"), "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
