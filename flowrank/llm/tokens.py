"""Word positions and word hashes of whole text columns, computed batch-wise with numpy.

The operators on documents need the same few things of every text: where its words are,
a stable 64-bit hash of each word, and hashes of runs of words. Here they are computed for
all texts of an Arrow batch at once, on the UTF-8 bytes, so no Python object is made per
word. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ALL = np.arange(256)

#: Bytes inside a word when words are separated by ASCII white space (blank, \t to \r).
NON_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Bytes inside a word when words are ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39) | (_ALL >= 0x41) & (_ALL <= 0x5A)
                | (_ALL >= 0x61) & (_ALL <= 0x7A) | (_ALL >= 0x80))
#: ASCII upper case to lower case; every other byte stays.
LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)

_SPAN = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_MULTIPLIER, _SPAN), _powers(_INVERSE, _SPAN)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of the texts of one batch: text ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray       # bytes of all texts, lower-cased where asked for
    text_start: np.ndarray  # byte offset of each text, plus the end
    start: np.ndarray      # byte offset of each word
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        out = np.empty(len(self.start), dtype=np.uint64)
        i = 0
        while i < len(out):
            base = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, base + _SPAN - 1, side="right")))
            span = int(self.end[j - 1] - base)
            up, down = (_UP, _DOWN) if span < _SPAN else (
                _powers(_MULTIPLIER, span + 1), _powers(_INVERSE, span + 1))
            sums = np.zeros(span + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[base:base + span]] * up[:span], out=sums[1:])
            a, b = self.start[i:j] - base, self.end[i:j] - base
            out[i:j] = (sums[b] - sums[a]) * down[a]
            i = j
        return mix(out)


def find_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Locate the words of every text of an Arrow string array."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), none, none, np.zeros(1, np.int64))
    _, offsets, values = texts.buffers()
    off = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = (np.frombuffer(values, np.uint8)[off[0]:off[-1]] if values is not None and off[-1] > off[0]
            else np.zeros(0, np.uint8))
    off = off - off[0]
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    breaks = off[:-1][off[:-1] < len(data)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[breaks] = inside[breaks]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = breaks[breaks > 0] - 1
    closes[last] = inside[last]
    start = np.flatnonzero(opens)
    return Words(data, off, start, np.flatnonzero(closes) + 1, np.searchsorted(start, off))


def run_hashes(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words that lies inside one text.

    Returns the index of the first word of each run, and the hash of the run.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        h = h * np.uint64(_MULTIPLIER) + hashes[k:k + n]
    room = np.repeat(words.first[1:], np.diff(words.first))[:n] - np.arange(n)
    at = np.flatnonzero(room >= length)
    return at, mix(h[at])


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum one value per word over each text."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[words.first[1:]] - sums[words.first[:-1]]


def slices(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column so that each holds about ``size`` bytes of text.

    Arrow batches are bounded in rows, not bytes; this bounds what long texts need at once. A
    text is never cut, so a longer one is a batch of its own.
    """
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        turn = np.cumsum(length.astype(np.int64)) // size
        edges = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
