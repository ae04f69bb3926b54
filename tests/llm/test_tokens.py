import os
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareflow.llm import packing, tokenfiles
from fareflow.llm.tokenizing import WordEncoder, encoder, tokenizer_path

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


@cache
def reference(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer


def ids_of(name, text):
    return reference(name).encode(text, add_special_tokens=False).ids


PIECES = ["The", "the", " ", "  ", "\n", "\n\n", "\t", "don't", "'s", "!!", "été", "ÉTÉ", "42", "½", " ", "　", "中文字", "é", "_", "<|endoftext|>", "\r\n", "\x1c", "İ", "ß", "ª", "x" * 70]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=4))
def test_words_put_together_are_the_whole_texts_ids(texts):
    for name in (BYTES, WORDS):
        found = encoder(tokenizer_path(name)).encode(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids_of(name, t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aestSTé×Ж'’“ \n\t\r\x0b\x00\x85\xa0\u2003\u3000.-_7½\u0301İ中"), max_size=30), max_size=4))
def test_cuts_fall_only_between_words(texts):
    for name in (BYTES, WORDS):
        found = encoder(tokenizer_path(name)).encode(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids_of(name, t) for t in texts]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_repeated_words_are_encoded_once_whatever_their_characters(name, monkeypatch):
    words, passed = WordEncoder(tokenizer_path(name)), []
    whole = words._whole
    monkeypatch.setattr(words, "_whole", lambda texts: passed.extend(texts) or whole(texts))
    text = "“Größe” – 中文 words, and more. "
    found = words.encode([text] * 200)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids_of(name, text)] * 200
    assert sum(map(len, passed)) <= len(text)


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 50_000])
def test_blocks_decode_to_what_was_encoded(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(max=50_000).astype("<u4")
    coder = tokenfiles.Coder(tokenfiles.frequencies(np.bincount(np.append(ids, 7), minlength=50_001)))
    docs = [(4, ids[: n // 3].tobytes()), (None, b""), (-5, ids[n // 3 :].tobytes())]
    raw = tokenfiles.pack_block(docs, coder)
    assert [(d, x.tobytes()) for d, x in tokenfiles.unpack_block(raw, coder)] == docs
    if n == 50_000:
        assert len(raw) < 2 * n + 8 * tokenfiles.LANES
        with pytest.raises(ValueError):
            list(tokenfiles.unpack_block(raw[:-8] + bytes(8), coder))


def test_frequencies_add_up_with_many_rare_ids():
    table = tokenfiles.frequencies(np.r_[1e12, np.ones(50_000), 0])
    assert table.sum() == 1 << tokenfiles.SCALE_BITS and table[-1] == 0 and table[:-1].min() >= 1


def documents(spark):
    rows = [(i, f"Text number {i} " * (i % 7), i) for i in range(300)] + [(1000, None, 0), (1001, "long words " * 3000, 0), (5, "again", 0), (None, "no id", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int"), rows


def test_files_return_every_document_in_order(spark, monkeypatch):
    monkeypatch.setattr(tokenfiles, "BLOCK_TOKENS", 500)
    docs, rows = documents(spark)
    found = tokenfiles.store_tokens(docs, tokenizer_path(BYTES), 2).orderBy("start").collect()
    at = 0
    for r in found:
        assert r.start == at
        at += len(r.ids) // 4
    assert [r.doc_id for r in found] == sorted((d for d, _, _ in rows), key=lambda d: -1 if d is None else d)
    expected = sorted(zlib.crc32(np.array([*ids_of(BYTES, t or ""), 2], "<u4").tobytes()) for _, t, _ in rows)
    assert sorted(zlib.crc32(r.ids) for r in found) == expected
    assert tokenfiles.store_tokens(docs.limit(0), tokenizer_path(BYTES), 2).count() == 0


def test_sequences_are_gapless_and_nearly_as_few_as_possible(spark):
    docs, rows = documents(spark)
    out = packing.packed(docs, tokenizer_path(WORDS), 0).toPandas()
    for _, pieces in out.sort_values("offset").groupby("sequence_id"):
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all() and pieces.length.sum() <= 2048
    expected = [(d, len(ids_of(WORDS, t or "")) + 1) for d, t, _ in rows]
    assert out.length.sum() == sum(n for _, n in expected)
    assert out.sequence_id.nunique() == -(-out.length.sum() // 2048)
    long = out[out.doc_id == 1001].sort_values("piece")
    assert (long.length[:-1] == 2048).all() and long.start.tolist() == [2048 * i for i in range(len(long))]
    ids = np.array([*ids_of(WORDS, "long words " * 3000), 0], "<u4")
    assert long.ids_crc32.tolist() == [zlib.crc32(ids[i : i + 2048].tobytes()) for i in range(0, len(ids), 2048)]
    assert packing.packed(docs.limit(0), tokenizer_path(WORDS), 0).count() == 0


def test_plans_use_exactly_the_pieces_there_are():
    rng = np.random.default_rng(5)
    for capacity in (7, 100):
        counts = np.r_[0, rng.integers(0, 40, capacity)]
        made, used = packing.plan(counts, capacity), np.zeros(capacity + 1, int)
        for times, mix in made:
            assert sum(n * k for n, k in mix) <= capacity
            for n, k in mix:
                used[n] += times * k
        assert (used == counts).all()
        longest = counts[capacity // 2 + 1 :].sum()
        assert sum(t for t, _ in made) <= 1.03 * max(longest, np.arange(capacity + 1) @ counts / capacity) + 2
    assert packing.plan(np.zeros(8)) == []


def test_the_knapsack_is_optimal():
    from itertools import product

    prices = np.array([0, 0.9, 2.1, 0, 4.3, 5.5])
    best = max(sum(k * prices[n] for n, k in zip((1, 2, 4, 5), c, strict=True)) for c in product(range(14), repeat=4) if c[0] + 2 * c[1] + 4 * c[2] + 5 * c[3] <= 13)
    chosen = packing.best_sequence(prices, 13)
    assert sum(n * k for n, k in chosen.items()) <= 13
    assert abs(sum(prices[n] * k for n, k in chosen.items()) - best) < 1e-9
