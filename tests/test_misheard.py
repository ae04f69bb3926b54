"""Misheard names.  All names are made up."""

import random

from fareflow.operators import misheard
from fareflow.operators.misheard import Chances

PLACES = ["sano", "sana", "norport", "nova sano", "belbri", "kelo", "keloheim", "o", "ölstad"]


def best_of_all(places, heard, chances):
    """Each place's best alignment, letter by letter."""
    def likelihood(said):
        best = {(0, 0): 1.0}
        for i in range(len(said) + 1):
            for j in range(len(heard) + 1):
                here = best.get((i, j), 0.0)
                for di, dj in ((1, 1), (1, 0), (0, 1)):
                    if i + di <= len(said) and j + dj <= len(heard):
                        step = here * chances[said[i] if di else "", heard[j] if dj else ""]
                        best[i + di, j + dj] = max(best.get((i + di, j + dj), 0.0), step)
        return best[len(said), len(heard)]
    top = max(map(likelihood, places))
    return min(p for p in places if likelihood(p) >= top * (1 - 1e-9))


def test_the_search_finds_the_best_of_all_places():
    rng = random.Random(3)
    chances = Chances({("s", "z"): 0.5, ("o", ""): 0.6, ("n", "m"): 0.3, ("a", "a"): 0.9}, 20)
    tree = misheard.letter_tree(PLACES)
    for _ in range(300):
        heard = "".join(c for c in rng.choice(PLACES) if rng.random() > 0.2) + rng.choice(["", "x", "m"])
        assert misheard.likeliest(tree, heard, chances) == best_of_all(PLACES, heard, chances), heard
    assert misheard.likeliest({}, "sano", chances) is None


def test_confusions_are_learnt_and_applied(spark):
    rng = random.Random(4)
    names = ["".join(rng.choice("bdeknorst") for _ in range(rng.randint(4, 9))) for _ in range(120)]
    # "d" is heard as "t", and "o" is not heard, every second time.
    hear = lambda name: "".join({"d": "t", "o": ""}.get(c, c) if rng.random() < 0.5 else c for c in name)
    pairs = spark.createDataFrame([(n, hear(n)) for n in names for _ in range(5)] + [(None, "x"), ("x", None), ("", "")], "said string, heard string")
    chances = misheard.learn_hearing(pairs)
    assert abs(chances["d", "t"] - 0.5) < 0.1 and abs(chances["o", ""] - 0.5) < 0.1 and chances["e", "e"] > 0.95
    heard = spark.createDataFrame([("tort", 1), ("tort", 2), (None, 3)], "heard string, suggestion int")
    places = spark.createDataFrame([("dodt",), ("tort",), ("dort",), ("", ), (None,)], "place string")
    assert sorted((r.heard or "", r.suggestion) for r in misheard.meant_places(heard, places, chances).collect()) == [("", None), ("tort", "tort"), ("tort", "tort")]
    assert misheard.meant_places(heard, places.limit(0), chances).where("suggestion IS NOT NULL").count() == 0
