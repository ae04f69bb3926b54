import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fareflow.llm.decontamination import PassageAutomaton, benchmark_passages, decontaminated, words_of


def windows(items, size):
    for item, words in items:
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            yield item, words[i : i + n]


def hits(items, words, size):
    """Positions and items by comparing every window with every place."""
    at, found = set(), set()
    for item, window in windows(items, size):
        for i in range(len(words) - len(window) + 1):
            if words[i : i + len(window)] == window:
                at |= set(range(i, i + len(window)))
                found.add(item)
    return at, found


words = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=300, deadline=None)
@given(st.lists(words, min_size=1, max_size=5), words, st.integers(1, 5))
def test_automaton_finds_what_comparing_everything_finds(items, text, size):
    named = [(str(i), w) for i, w in enumerate(items)]
    spans, found = PassageAutomaton(named, size).passages(text)
    assert ({i for a, b in spans for i in range(a, b)}, found) == hits(named, text, size)


def test_words_follow_the_pattern():
    text = "Ünder_The-SEA 42\tÉté·x\x7f"
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert [w.decode() for w in words_of(text.encode())] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


ITEM = "one two three four five six seven eight nine ten eleven twelve"


def test_rows_with_nulls_repeats_and_other_columns(spark):
    docs = spark.createDataFrame(
        [(1, f"Before. {ITEM.upper()}! After", "x"), (2, None, "y"), (3, "", "z"), (1, f"Before. {ITEM.upper()}! After", "x"), (None, "tiny item", None)],
        "doc_id long, text string, spans string",
    )
    items = spark.createDataFrame([(7, ITEM), (8, "Tiny, item"), (9, None), (9, "?!")], "item_id int, text string")
    rows = benchmark_passages(docs, items).collect()
    found = sorted(((r.doc_id or 0), r.spans, r.passages.n_words, [tuple(s) for s in r.passages.spans], r.passages["items"]) for r in rows if r.passages.spans)
    assert found == [(0, None, 2, [(0, 2)], ["8"]), (1, "x", 14, [(1, 13)], ["7"]), (1, "x", 14, [(1, 13)], ["7"])]
    assert len(rows) == 5


def test_passages_are_cut_and_mostly_copied_texts_go(spark):
    filler = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"{filler} {ITEM}. Ende", 5), (2, f"a {ITEM}", 6), (3, "clean", 7), (4, None, 8)], "doc_id long, text string, n_chars long")
    items = spark.createDataFrame([(7, ITEM)], "item_id int, text string")
    kept = decontaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, f"{filler} . Ende"), (3, "clean"), (4, None)]


def test_large_benchmarks_are_matched_in_blocks(spark, monkeypatch):
    from fareflow.llm import decontamination

    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 12)
    other = ITEM.replace("e", "o")
    docs = spark.createDataFrame([(1, f"{ITEM} x {other}")], "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate((ITEM, other, "no match here"))], "item_id int, text string")
    row = benchmark_passages(docs, items).head()
    assert ([tuple(s) for s in row.passages.spans], row.passages["items"]) == ([(0, 12), (13, 25)], ["0", "1"])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert benchmark_passages(docs, items).count() == 0
    one = spark.createDataFrame([(1, "some text")], docs.schema)
    assert benchmark_passages(one, items).head().passages.spans == []


def test_a_column_called_passages_stays(spark):
    items = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")
    df = spark.createDataFrame([(1, "x one two three four y z w v u t s", "mine")], "doc_id long, text string, passages string")
    assert [tuple(r) for r in decontaminated(df, items).collect()] == [(1, "x  y z w v u t s", "mine")]


def test_what_stands_around_a_passage_stays(spark):
    items = spark.createDataFrame([("a", "Één two 3 fouR")], "item_id string, text string")
    texts = {
        "  ¿w v, (Één two-3\nfour)! 😀 u t s r q.\n": "  ¿w v, ()! 😀 u t s r q.\n",
        "Één TWO 3 four w v u t s ... Één two 3 FOUR": " w v u t s ... ",
        "a b c": "a b c", "...": "...", "": "", None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r.text for r in decontaminated(df, items, max_coverage=0.7).collect()]
    assert sorted(found, key=repr) == sorted(texts.values(), key=repr)
