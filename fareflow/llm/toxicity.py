"""Toxicity by a support vector machine on a subsequence string kernel.

The kernel compares two short strings by the four-letter subsequences they
share, with less weight the wider their gaps, so an insult still matches with
letters inserted, left out or followed by another ending.  Nyström landmarks
turn the kernel into ordinary features for a linear machine.  A subsequence
kernel is a sum over subsequences, so the trained machine folds into one weight
for each of them, and scoring a word costs a few look-ups.

Only documents carry labels.  A toxic document is toxic through some of its
words; training looks for the few word parts that explain the toxic documents
and hardly occur in clean ones, and takes the words that hold them as insults.
A document's probability follows from its most toxic word and from how many of
its words are toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.storage import map_texts

#: Labelled documents of each class that the machine is trained on at most.
TRAIN_DOCUMENTS = 2500
#: Distinct words of clean documents that the machine is trained on at most.
CLEAN_WORDS = 20_000
#: Letters in a word part, and how many parts of toxic documents are considered
#: as the reason for the label.
PART = 5
SUSPECT_PARTS = 1500
#: Distinct insults that the machine is trained on at most.
TOXIC_WORDS = 2000
#: Disguised forms of each insult that the machine also sees.
INSERTED = 6
LANDMARKS = 256
SPAN = 6
DECAY = 0.6
FEATURES = 1 << 20
#: Longer words are cut into overlapping stretches of this many letters.
STRETCH = 24
#: Word scores remembered by each worker process.
REMEMBERED = 150_000
#: Words whose subsequences are held at the same time.
CHUNK = 1000

GAPS = tuple((a, b, c) for a, b, c in combinations(range(1, SPAN), 3))
_SPELLED = re.compile(r"(?<![^\W_])[^\W_](?:[\W_]+[^\W_](?![^\W_])){2,}")
_OTHER = re.compile(r"[\W\d_]+")


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def stretches(word: str) -> list[str]:
    """The letters of ``word`` in lower case, in one piece if not too long."""
    letters = _OTHER.sub("", word.lower())
    if len(letters) <= STRETCH:
        return [letters]
    return [letters[i : i + STRETCH] for i in range(0, len(letters) - STRETCH // 2, STRETCH // 2)]


def words_of(text: str) -> set[str]:
    """Distinct words between white space, and words spelled out letter by
    letter put together."""
    return {*text.split(), *(_OTHER.sub("", m) for m in _SPELLED.findall(text))}


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, feature, value) of all weighted subsequences, ordered by
    word; the values of a word have length 1."""
    marked = [f"^{w}$" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), "<u4").astype("u8")
    row = np.repeat(np.arange(len(words)), [len(w) for w in marked])
    keys, values = [], []
    for a, b, c in GAPS:
        if len(codes) <= c:
            continue
        here = np.flatnonzero(row[:-c] == row[c:])
        mixed = codes[here]
        for gap in (a, b, c):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[here + gap]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)
        keys.append(row[here] * FEATURES + mixed.astype("i8"))
        values.append(np.full(len(here), DECAY ** (c - 3)))
    if not keys:
        return np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0)
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    value = np.bincount(inverse, np.concatenate(values), len(distinct))
    at, feature = distinct // FEATURES, distinct % FEATURES
    return at, feature, value / np.sqrt(np.bincount(at, value**2, len(words)))[at]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised subsequence kernel of every word with every landmark."""
    z_row, z_feature, z_value = subsequences(landmarks)
    columns, place = np.unique(z_feature, return_inverse=True)
    dense = np.zeros((len(columns) + 1, len(landmarks)), "f4")
    dense[place, z_row] = z_value
    out = np.zeros((len(words), len(landmarks)), "f4")
    for i in range(0, len(words), 1000):
        row, feature, value = subsequences(words[i : i + 1000])
        at = np.searchsorted(columns, feature)
        shared = np.flatnonzero(columns[np.minimum(at, len(columns) - 1)] == feature)
        if len(shared):
            rows, first = np.unique(row[shared], return_index=True)
            out[i + rows] = np.add.reduceat(dense[at[shared]] * value[shared, None].astype("f4"), first)
    return out


@dataclass(frozen=True)
class Machine:
    """Weights of subsequences, and those that turn a document's ``signs`` into
    a probability."""

    weights: np.ndarray
    bias: float
    slopes: tuple[float, float, float] = (1.0, 0.0, 0.0)
    shift: float = 0.0

    def score_words(self, words: list[str]) -> np.ndarray:
        cut = [stretches(w) for w in words]
        flat, each = [s for c in cut for s in c], []
        for i in range(0, len(flat), CHUNK):
            row, feature, value = subsequences(flat[i : i + CHUNK])
            each.append(np.bincount(row, self.weights[feature] * value, len(flat[i : i + CHUNK])) + self.bias)
        return np.maximum.reduceat(np.concatenate(each), np.cumsum([0, *map(len, cut[:-1])]))

    def signs(self, scores: list[float]) -> tuple[float, float, float]:
        """Highest of a document's word scores, number of toxic words (as a
        logarithm) and their share."""
        if not scores:
            return self.bias, 0.0, 0.0
        toxic = sum(s > 0 for s in scores)
        return max(scores), math.log1p(toxic), toxic / len(scores)

    def probability(self, signs: np.ndarray) -> np.ndarray:
        return logistic(signs @ np.array(self.slopes) + self.shift)


def train_words(toxic: list[str], clean: list[str]) -> Machine:
    """Squared-hinge machine that tells ``toxic`` words from ``clean`` ones.
    It also sees each toxic word with a letter inserted, in INSERTED ways."""
    rng = np.random.default_rng(0)
    cuts = [(w, int(rng.integers(1, max(2, len(w))))) for w in toxic for _ in range(INSERTED)]
    toxic = toxic + [w[:i] + chr(97 + int(rng.integers(26))) + w[i:] for w, i in cuts]
    drawn = [(toxic, LANDMARKS * 3 // 4), (clean, LANDMARKS // 4)]
    landmarks = list(dict.fromkeys(words[i] for words, n in drawn for i in rng.permutation(len(words))[:n]))
    inner, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype("f8"))
    root = vectors / np.sqrt(np.maximum(inner, 1e-3))
    x = np.column_stack([kernel(toxic + clean, landmarks) @ root, np.ones(len(toxic) + len(clean))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.where(y > 0, min(20.0, len(clean) / len(toxic)), 1.0)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        part = x[inside] * cost[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + np.eye(len(w)), part.T @ y[inside])
        done = np.allclose(new, w, atol=1e-6)
        w = new
        if done:
            break
    row, feature, value = subsequences(landmarks)
    weights = np.bincount(feature, value * (root @ w[:-1])[row], FEATURES).astype("f4")
    return Machine(weights, float(w[-1]))


def parts(word: str) -> set[str]:
    """All runs of PART letters in ``word``, with marks at its ends; a shorter
    word is one part."""
    marked = f"^{word}$"
    return {marked[i : i + PART] for i in range(max(1, len(marked) - PART + 1))}


def explaining(suspects: dict[str, list[int]]) -> list[str]:
    """Few parts that together occur in the toxic documents: each time the one
    found in most documents not yet explained, while it explains at least two."""
    left, chosen = {w: set(d) for w, d in suspects.items()}, []
    while left:
        part = max(left, key=lambda w: (len(left[w]), w))
        docs = left.pop(part)
        if len(docs) < 2 and chosen:
            break
        chosen.append(part)
        left = {w: d - docs for w, d in left.items() if not d <= docs}
    return chosen


def scored(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with columns ``signs`` (see ``Machine``) and ``score`` (the
    probability of being toxic) added; texts are in column ``text``.  Null
    texts count as empty.  Columns of these names are replaced."""
    return _scored(docs.drop("signs", "score"), machine).select("row.*", "signs", "score")


def _scored(docs: DataFrame, machine: Machine) -> DataFrame:
    """(row, signs, score) with each row of ``docs`` as a struct, so that its
    text goes to the workers only once."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, known = shared.value, {}
        for batch in batches:
            signs = []
            texts = batch.column(0).field("text")
            for i in range(0, len(texts), 16):
                split = [words_of(t or "") for t in texts.slice(i, 16).to_pylist()]
                new = set().union(*split).difference(known)
                if new:
                    known.update(zip(new, machine.score_words(list(new)).tolist(), strict=True))
                signs += [machine.signs(list(map(known.__getitem__, words))) for words in split]
                if len(known) > REMEMBERED:
                    for word in new:
                        del known[word]
            values = np.array(signs, "f8").reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signs, pa.list_(pa.float64())), pa.array(machine.probability(values))], ["row", "signs", "score"])

    rows = docs.select(F.struct("*").alias("row"))
    return map_texts(rows, score, f"row {rows.schema['row'].dataType.simpleString()}, signs array<double>, score double")


def train(docs: DataFrame, labels: DataFrame, *, usable: Column | bool = True) -> Machine:
    """A machine trained on at most TRAIN_DOCUMENTS labelled documents of each
    class, chosen by hash among the labels where ``usable`` holds.

    ``labels`` has doc_id and toxic (0 or 1, null ignored).  Without documents
    of both classes the machine gives every text the share of toxic ones.
    """
    rows = labels.where(F.lit(usable) if isinstance(usable, bool) else usable).where("doc_id is not null and toxic in (0, 1)")
    chosen = None
    for toxic in (0, 1):
        part = rows.where(F.col("toxic") == toxic).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS)
        chosen = part if chosen is None else chosen.union(part)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).persist()
    try:
        return _trained(sample)
    finally:
        sample.unpersist()


def _trained(sample: DataFrame) -> Machine:
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    share = n_toxic / (n_toxic + n_clean) if totals else 0.0
    constant = Machine(np.zeros(FEATURES, "f4"), 0.0, (0.0, 0.0, 0.0), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    if not n_toxic or not n_clean:
        return constant

    def pieces(kind: str, take) -> DataFrame:
        """(doc_id, ``kind``, toxic): what ``take`` makes of each document's words."""

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, text in enumerate(batch.column(1).to_pylist()):
                    found = pa.array(sorted(take({s for w in words_of(text or "") for s in stretches(w)} - {""})), pa.string())
                    ids, toxic = (batch.column(c).take(pa.array([i] * len(found), pa.int32())) for c in (0, 2))
                    yield pa.RecordBatch.from_arrays([ids, found, toxic], ["doc_id", kind, "toxic"])

        types = {f.name: f.dataType.simpleString() for f in sample.schema}
        rows = sample.select("doc_id", "text", "toxic")
        return map_texts(rows, split, f"doc_id {types['doc_id']}, {kind} string, toxic {types['toxic']}")

    found_in = [F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")]
    rare = F.col("good") * n_toxic * 5 <= F.col("bad") * n_clean
    runs = pieces("part", lambda words: set().union(*map(parts, words)))
    suspects = runs.groupBy("part").agg(*found_in).where((F.col("bad") >= 2) & rare).orderBy(F.desc("bad"), "part").limit(SUSPECT_PARTS)
    where = runs.where("toxic = 1").join(F.broadcast(suspects.select("part")), "part").groupBy("part").agg(F.collect_list("doc_id").alias("docs"))
    chosen = set(explaining({r["part"]: r["docs"] for r in where.collect()}))

    words = pieces("word", lambda words: words).groupBy("word").agg(*found_in).persist()
    named = [r["word"] for r in words.where(rare).orderBy(F.desc("bad"), "word").toLocalIterator() if not chosen.isdisjoint(parts(r["word"]))]
    clean = [r["word"] for r in words.where((F.col("good") > 0) & ~rare).orderBy(F.xxhash64("word")).limit(CLEAN_WORDS).collect()]
    words.unpersist()
    if not named or not clean:
        return constant
    machine = train_words(named[:TOXIC_WORDS], clean)
    rows = scored(sample, machine).select("signs", "toxic").collect()
    return calibrated(machine, np.array([r["signs"] for r in rows]), np.array([r["toxic"] for r in rows], "f8"))


def calibrated(machine: Machine, signs: np.ndarray, toxic: np.ndarray) -> Machine:
    """``machine`` with the probability fitted to labelled documents."""
    x = np.column_stack([signs, np.ones(len(signs))])
    w, held = np.zeros(4), np.diag([0.1, 0.1, 0.1, 0.01])
    for _ in range(50):
        p = logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + held, x.T @ (p - toxic) + held @ w)
        w -= np.clip(step, -5, 5)
    return Machine(machine.weights, machine.bias, tuple(w[:3].tolist()), float(w[3]))


def without_toxic(docs: DataFrame, machine: Machine, threshold: float) -> DataFrame:
    """Rows of ``docs`` whose probability is below ``threshold``, unchanged."""
    return _scored(docs, machine).where(F.col("score") < threshold).select("row.*")
