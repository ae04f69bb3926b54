"""Repairs against a search over all edits.  All conversations are made up."""

import itertools
import random

from fareflow.llm import repair


def plain_best(turns):
    """The least (cost, audit) by relaxing all states until nothing improves."""
    n, best = len(turns) // 2, {(0, repair.START): (0, "")}
    changed = True
    while changed:
        changed = False
        for (i, state), (cost, audit) in list(best.items()):
            moves = []
            follow = {0: (2, "u"), 1: (2, "u"), 2: (3, "a"), 3: (2, "u")}[state]
            moves.append((5, "I", i, follow[0]))
            if i < n:
                role, fault = turns[2 * i], turns[2 * i + 1]
                moves.append((2, "D", i + 1, state))
                if fault in "-t":
                    late = 5 * (fault == "t")
                    moves.append((1 + late, "R", i + 1, follow[0]))
                    if role == follow[1]:
                        moves.append((late, "K", i + 1, follow[0]))
                    if role == "s" and state == 0:
                        moves.append((late, "K", i + 1, 1))
            for price, letter, j, to in moves:
                new = (cost + price, audit + letter)
                if len(new[1]) <= 2 * n + 3 and new < best.get((j, to), (10**9, "")):
                    best[j, to] = new
                    changed = True
    return min(best[n, s] for s in (0, 3) if (n, s) in best)


def test_cheapest_edits_equal_a_search_over_all():
    kinds = [r + f for r in "sua?" for f in "-bdt"]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert repair.cheapest_repair("".join(turns)) == plain_best("".join(turns)), turns
    rng = random.Random(5)
    for _ in range(800):
        turns = "".join(rng.choice(kinds) for _ in range(rng.randint(4, 14)))
        assert repair.cheapest_repair(turns) == plain_best(turns), turns


def test_bounds_never_exceed_the_cost():
    rng = random.Random(6)
    for _ in range(300):
        turns = "".join(rng.choice("sua?") + rng.choice("--bdt") for _ in range(rng.randint(0, 12)))
        assert repair.suffix_bounds(turns)[0][0] <= plain_best(turns)[0]


def test_a_very_long_conversation_ends():
    rng = random.Random(7)
    turns = "".join(rng.choice("uuas") + rng.choice("---dt") for _ in range(20_000))
    cost, audit = repair.cheapest_repair(turns)
    assert len(audit) - audit.count("I") == 20_000 and cost >= repair.suffix_bounds(turns)[0][0]


def test_tables(spark, monkeypatch):
    monkeypatch.setattr(repair, "RUN", 3)
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 5, "user", "One?"), (2, 7, "user", "Two?"), (2, 8, "assistant", "Yes"), (2, 8, "assistant", "Yes."), (2, 9, "assistant", "Yes."),
        (3, None, None, None), (3, None, "user", " \t\n"),
        (4, None, "user", "Who?"), (4, 3, None, "Me."),
        (None, 1, "user", "No id."), (None, 2, "assistant", "Still here."),
        (5, 0, "user", "x" * 300_000 + "."), (5, 1, "assistant", " ."),
    ]
    df = spark.createDataFrame([(*r, "y") for r in rows], "conv_id long, turn long, role string, text string, place string")
    found = repair.repaired(df.repartition(4))
    report = {r.conv_id: tuple(r)[1:] for r in found.report.collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 1, 1, 3, 6, "DKDKD"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 0, 1, 1, "KR"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        5: (0, 0, 0, 0, 0, 0, "KK"),
    }
    turns = {}
    for r in found.turns.orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
        assert len(turns[r.conv_id]) == r.place + 1
    assert turns[1] == [(r, t) for _, _, r, t in rows[:3]]
    assert 3 not in turns
    assert turns[4] == [("user", "Who?"), ("assistant", "Me.")]
    assert turns[2] == [("user", "Two?"), ("assistant", "Yes.")]
    assert turns[5] == [("user", rows[-2][3]), ("assistant", " .")]
    assert repair.repaired(df.limit(0)).report.count() == 0 == repair.repaired(df.limit(0)).turns.count()
