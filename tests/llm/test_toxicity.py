import random
from itertools import combinations

import numpy as np
import pytest

from fareflow.llm import toxicity


def plain_kernel(a, b):
    """Shared weighted subsequences, counted one by one."""

    def weights(word):
        out = {}
        for at in combinations(range(len(word)), 4):
            if at[-1] - at[0] < toxicity.SPAN:
                key = "".join(word[i] for i in at)
                out[key] = out.get(key, 0) + toxicity.DECAY ** (at[-1] - at[0] - 3)
        return out

    x, y = weights(f"^{a}$"), weights(f"^{b}$")
    size = np.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
    return sum(v * y.get(k, 0) for k, v in x.items()) / size if size else 0.0


def test_the_kernel_counts_gapped_subsequences():
    words = ["idiot", "idxiot", "idot", "ananas", "", "a", "ab", "élan"]
    found = toxicity.kernel(words, ["idiot", "ananas", "elan"])
    assert np.allclose(found, [[plain_kernel(w, z) for z in ("idiot", "ananas", "elan")] for w in words], atol=1e-5)


# Invented words; "grubnik", "smorvat" and "plotzen" play the insults.
INSULTS = ("grubnik", "smorvat", "plotzen")


def sentence(rng, insult=None, n=40):
    words = ["".join(rng.choices(["ta", "le", "ri", "mo", "en", "su", "ka"], k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(words[: n // 2] + [insult] * bool(insult) + words[n // 2 :])


@pytest.fixture(scope="module")
def machine(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.choice(INSULTS) if i % 5 == 0 else None), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))


def test_new_texts_and_disguised_insults(spark, machine):
    rng = random.Random(5)
    bad = ["Grubnik!", "grubxnik", "s m o r v a t", "g-r-u-b-n-i-k", "plotzende", "smor*vat"]
    rows = [(1, sentence(rng, b)) for b in bad] + [(0, sentence(rng)) for _ in range(200)]
    out = toxicity.scored(spark.createDataFrame(rows, "toxic int, text string"), machine).collect()
    assert [r.text for r in out if r.toxic and r.score < 0.7] == []
    assert sum(r.score >= 0.7 for r in out if not r.toxic) == 0


def test_odd_rows_and_filtering(spark, machine):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", None), (None, "ta le ri", 1.0), (4, "ta grubnik le", 1.0), (5, "ta" * 50_000, 1.0)], "doc_id long, text string, score double")
    kept = toxicity.without_toxic(docs.drop("score"), machine, 0.7)
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5]


def test_labels_of_one_class_give_their_share(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "other text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    for rows in (labels, labels.limit(0)):
        assert all(r.score < 0.01 for r in toxicity.scored(docs, toxicity.train(docs, rows)).collect())
