import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fareflow.llm.components import connected_components
from fareflow.llm.simhash import fingerprint, links, near_duplicate_groups, one_of_each_group, spanning_links


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    rng = random.Random(1)
    for n in (0, 1, 3, 4, 5, 9, 200):
        text = " \n".join(rng.choice(["The", "ÉTÉ", "cat", "a b"]) for _ in range(n))
        assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def groups_by_comparing_all(prints, bits):
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= bits:
                root[top(a)] = top(b)
    out = {}
    for p in prints:
        out.setdefault(top(p), set()).add(p)
    return {frozenset(g) for g in out.values()}


def test_links_join_what_comparing_all_pairs_joins(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(rng.choice([0, 1, 5])):
            for _ in range(rng.choice([1, 3, 4, 5, 6])):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    roots = connected_components(links(spark.createDataFrame(signed, "fingerprint long"), 4)).collect()
    found = {}
    for r in roots:
        found.setdefault(r.root, set()).add(r.node % 2**64)
    expected = {g for g in groups_by_comparing_all(prints, 4) if len(g) > 1}
    assert {frozenset(g) for g in found.values()} == expected
    assert all(root % 2**64 in g and root == min(x - 2**64 if x >> 63 else x for x in g) for root, g in found.items())


def test_a_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101)]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.root) for r in roots} == {(i, 1) for i in range(1, 61)} | {(100, 100), (101, 100)}


def test_copies_empty_texts_and_null_ids(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame(
        [(5, text, 1), (3, text + " more", 2), (9, "something else altogether here", 3), (8, None, 4), (7, "  ", 5), (None, text, 6), (3, text + " more", 2)],
        "doc_id long, text string, fingerprint int",
    )
    rows = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert rows == {(5, 3), (3, 3), (None, 3), (9, 9), (8, 7), (7, 7)}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_dense_group_needs_few_comparisons():
    from fareflow.llm.simhash import spanning_links

    prints = np.array([1 << i | 1 << j for i in range(60) for j in range(i)], "i8")
    assert len(spanning_links(prints, 4)) == len(prints) - 1


def test_the_highest_bit_counts_as_one():
    near = np.array([0, 1 - (1 << 63), -1], "i8")
    assert spanning_links(near, 4) == [(0, 1 - (1 << 63))]


def test_unlike_rows_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{w}{i}" for w in ("one", "two", "three", "four", "five", "six")) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5]), (9, texts[5]), (8, texts[5]), (None, texts[5])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    kept = one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.text for r in kept.collect()) == texts
    assert {r.doc_id for r in kept.where(F.col("text") == texts[5]).collect()} == {8}
