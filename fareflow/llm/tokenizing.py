"""Token ids of whole texts, with repeated words encoded once.

Both supported vocabularies split a text into words before merging, so the ids
of a text are those of its parts put together if it is cut only between words.
NumPy cuts many texts at once and Arrow finds the different parts, so that only
these are looked up, and only unknown ones encoded.  Where a split is not
certain there is no cut; texts with special tokens go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa

#: Parts remembered by each worker process (about 80 MB).
REMEMBERED = 400_000
#: Characters encoded at once; a longer text is encoded alone.
BATCH = 1 << 22

BLANK, LETTER, DIGIT, MARK, APOSTROPHE, CONTROL, BEYOND_ASCII = range(7)


def _kinds() -> np.ndarray:
    """Kind of each byte of UTF-8."""
    kinds = np.full(256, BEYOND_ASCII, "u1")
    for i, c in enumerate(map(chr, range(128))):
        kinds[i] = (
            BLANK if c in " \t\n\r" else LETTER if c.isalpha() else DIGIT if c.isdigit()
            else APOSTROPHE if c == "'" else MARK if c.isprintable() else CONTROL
        )
    return kinds


def _between() -> np.ndarray:
    """Whether a word always ends between two kinds, at 8 * first + second.
    An apostrophe may belong to the letters after it, as in "it's"."""
    ends = np.zeros((8, 8), bool)
    ends[LETTER, [BLANK, DIGIT, MARK, APOSTROPHE, CONTROL]] = True
    ends[DIGIT, [BLANK, LETTER, MARK, APOSTROPHE, CONTROL]] = True
    ends[MARK, [BLANK, LETTER, DIGIT]] = True
    ends[APOSTROPHE, BLANK] = True
    return ends.ravel()


def _tails(characters: list[str]) -> np.ndarray:
    """Marks the last two UTF-8 bytes of each character."""
    marked = np.zeros(1 << 16, bool)
    marked[[int.from_bytes(c.encode()[-2:], "big") for c in characters]] = True
    return marked


KINDS, BETWEEN = _kinds(), _between()
# The lower case of İ ends with a combining mark, which is no letter.
LETTER_TAILS = _tails([c for c in map(chr, range(0xC0, 0x530)) if c.isalpha() and c != "İ"])
SPACE_TAILS = _tails([c for c in map(chr, range(0x80, 0x3001)) if c.isspace() or c == "\u180e"])


def part_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 text before which a word certainly ends."""
    kinds, starts = KINDS[data], np.zeros(len(data), bool)
    starts[1:] = BETWEEN[kinds[:-1] * np.uint8(8) + kinds[1:]]
    last = np.flatnonzero((kinds[:-1] == BEYOND_ASCII) & (kinds[1:] != BEYOND_ASCII))
    tail = data[last - 1].astype("u2") << np.uint16(8) | data[last]
    after = kinds[last + 1]
    starts[last + 1] = np.where(after == BLANK, ~SPACE_TAILS[tail], LETTER_TAILS[tail] & (after != LETTER))
    return starts


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, exactly as the tokenizer
    file would with the whole text, without adding special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # This vocabulary drops white space and case.
        self.marks_ends = self.model.end_of_word_suffix == "</w>"
        # Letters up to ÿ in UTF-8, without × and ÷.
        self.word = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
        # Byte-level vocabularies write bytes that do not print as later characters.
        later = map(chr, count(256))
        self.written = "".join(chr(b) if 33 <= b <= 126 or b >= 161 and b != 173 else next(later) for b in range(256))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[bytes]) -> None:
        """Remembers the ids of ``parts``; single words need no more splitting."""
        words = [p for p in parts if self.word.fullmatch(p)]
        if words:
            joined = b"\n".join(words)
            if self.marks_ends:
                joined = joined.replace(b" ", b"").decode().lower().encode()
            spelled = joined.decode("latin-1").translate(self.written).split(self.written[ord("\n")])
            ids = [[t.id for t in self.model.tokenize(w)] for w in spelled]
            raw = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = list(accumulate((4 * len(i) for i in ids), initial=0))
            self.known.update((w, raw[i:j]) for w, i, j in zip(words, ends, ends[1:], strict=False))
        others = [p for p in parts if p not in self.known]
        self.known.update(zip(others, self._whole([p.decode() for p in others]), strict=True))

    def _batch(self, texts: list[str]) -> list[bytes]:
        special = [i for i, t in enumerate(texts) if any(map(t.__contains__, self.special))]
        raw = [t.encode() for t in texts]
        for i in special:
            raw[i] = b""
        bounds = np.cumsum([0, *map(len, raw)])
        data = np.frombuffer(b"".join(raw), "u1")
        if len(data):
            marked = part_starts(data)
            marked[bounds[bounds < len(data)]] = True
            starts = np.flatnonzero(marked)
            offsets = np.append(starts, len(data)).astype("i4")
            parts = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
            different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
            new = [p for p in different if p not in self.known]
            self._learn(new)
            ids = pa.array([self.known[p] for p in different], pa.large_binary()).take(parts.indices)
            _, places, joined = ids.buffers()
            cuts = np.frombuffer(places, "i8")[np.searchsorted(starts, bounds)].tolist()
            out = [joined[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            if len(self.known) > REMEMBERED:
                for part in new:
                    del self.known[part]
        else:
            out = raw
        for i in special:
            out[i] = self._whole([texts[i]])[0]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        first = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > BATCH:
                out += self._batch(texts[first:i])
                first, size = i, 0
            size += len(text)
        return out + self._batch(texts[first:])


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each file and worker process."""
    return WordEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
