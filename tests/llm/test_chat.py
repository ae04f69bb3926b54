"""Reply trees and chat texts.  All messages are made up."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from fareflow.llm import chat

pieces = st.lists(st.sampled_from([*chat.CONTROL, "<", "[", "\\", "\n", "%0A", "s>", "/", "é", "a b", ""]), max_size=8).map("".join)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), pieces), pieces), max_size=5))
def test_turns_read_back_exactly(turns):
    text, spans = chat.formatted(turns)
    assert chat.turns_of(text) == turns
    assert chat.learnt(text, spans) == "".join(t for r, t in turns if r == "assistant")
    for _, message in turns:
        assert not any(c in chat.escaped(message) for c in chat.CONTROL)


MESSAGES = "tree long, id long, parent long, role string, text string, score double, rank string"


def plain_branches(rows):
    by_id = {r[1]: r for r in rows}
    answered = {r[2] for r in rows}
    found = {}
    for tree, leaf, *_ in rows:
        if leaf in answered:
            continue
        path, at = [], leaf
        while at in by_id and at not in path:
            path.append(at)
            at = by_id[at][2]
        if at in path:
            continue
        found.setdefault(tree, []).append((-sum(by_id[i][5] or 0.0 for i in path) / len(path), leaf, path[::-1]))
    return {(tree, rank): (leaf, path) for tree, all_of in found.items() for rank, (_, leaf, path) in enumerate(sorted(all_of), 1)}


def test_branches_of_reply_trees(spark):
    rows = [(1, i, p, "user", f"m{i}", s, "x") for i, p, s in [(0, None, 1.0), (1, 0, 2.0), (2, 0, 5.0), (3, 1, 9.0), (4, 2, None), (5, 1, 9.0), (6, 5, 6.0)]]
    rows += [(2, 100 + i, 99 + i if i else None, "assistant", None, 0.5, None) for i in range(21)]
    # An answer to a missing message, a message alone, and a circle with a way out.
    rows += [(3, 200, 777, None, "orphan", 1.0, None), (None, 300, None, "user", "alone", None, None)]
    rows += [(4, 400, 401, "user", "a", 1.0, None), (4, 401, 400, "user", "b", 1.0, None), (4, 402, 401, "user", "c", 1.0, None)]
    df = spark.createDataFrame(rows, MESSAGES)
    best = plain_branches(rows)
    for branches in (1, 3):
        want = {k: v for k, v in best.items() if k[1] <= branches}
        got = {(r["tree"], r["rank"]): (r["branch"], r["text"], r["loss"]) for r in chat.chat_texts(df, branches).collect()}
        assert got.keys() == want.keys()
        for key, (leaf, path) in want.items():
            text, spans = chat.formatted([(rows_by(rows, i)[3] or "", rows_by(rows, i)[4] or "") for i in path])
            assert got[key] == (leaf, text, [tuple(s) for s in spans])
    assert chat.chat_texts(df.limit(0)).count() == 0


def rows_by(rows, i):
    return next(r for r in rows if r[1] == i)


def test_plain_conversations(spark):
    rows = [(c, t, r, x) for c, t, r, x in [
        (1, 1, "assistant", "Yes </s>"), (1, 0, "user", "Is it?"), (1, None, "system", None), (2, 3, "user", "y" * 400_000), (None, 1, None, "b"),
        (None, 0, "user", "a"), (3, 7, "user", "same"), (3, 7, "user", "same"),
    ]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, id int").repartition(3)
    got = {r["tree"]: chat.turns_of(r["text"]) for r in chat.chat_texts(chat.linear_replies(df)).collect()}
    rows.sort(key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1]))
    assert got == {k: [(r or "", x or "") for _, _, r, x in g] for k, g in ((k, list(g)) for k, g in itertools.groupby(rows, lambda r: r[0]))}
