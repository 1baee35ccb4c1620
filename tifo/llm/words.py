"""Word hashes of whole Arrow text columns, computed on their UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
The hash of a word is a polynomial in its bytes modulo 2**64, so one running
sum over a block of texts gives the hashes of all its words at once. A-Z count
as a-z unless ``fold_case`` is off.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of this size. A block takes some 40 times its size in memory while it is worked on.
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Bytes of plain terms: letters, A-Z as a-z, digits and all of other scripts; any other byte is a space.
TERM_BYTES = np.full(256, ord(" "), np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    TERM_BYTES[_low:_high] = np.arange(_low, _high)
TERM_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64, endpoint=False)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts in blocks of about ``block_bytes``: (bytes, row offsets). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end
    # Arrow keeps freed batches for itself; a worker that waits for its next task would hold them all along.
    pa.default_memory_pool().release_unused()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each row's offsets into the words."""
    inside = ~SPACE[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Mixed 64-bit hash of the bytes of each span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * _power_table(_BASE, len(data) + 1)[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def word_hashes(texts: pa.Array, fold_case: bool = True) -> Iterator[np.ndarray]:
    """Per text, the hashes of its words in order."""
    for data, offsets in text_blocks(texts):
        starts, ends, rows = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends, fold_case)
        for a, b in zip(rows[:-1], rows[1:]):
            yield hashes[a:b]


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence if it is shorter."""
    n = min(size, len(words))
    if not n:
        return words[:0]
    runs = len(words) - n + 1
    total = np.full(runs, n, np.uint64)
    for place in range(n):
        total += words[place:place + runs] * _PLACES[place]
    return mix(total)


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words."""
    for data, offsets in text_blocks(texts):
        starts, ends, rows = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        runs = gram_hashes(words, size)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            found = np.sort(runs[a:b - size + 1] if b - a >= size else gram_hashes(words[a:b], size))
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) > 1 else found


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, row and number within the row of every line of each text."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.union1d(offsets[:-1], breaks)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - (data[ends - 1] == 10)
    rows = np.searchsorted(offsets, starts, "right") - 1
    number = np.searchsorted(breaks, starts, "right") - np.searchsorted(breaks, offsets[rows], "right")
    return starts, ends, rows, number


class Sequences:
    """Hashes of word sequences inside a block, from one running sum over its words."""

    def __init__(self, words: np.ndarray) -> None:
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _power_table(_BASE, len(words) + 1)[:-1], out=self.sums[1:])
        self.shift = _power_table(_BASE_INVERSE, len(words) + 2)

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.shift[start]

    def without(self, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Raw hash of the words from ``start`` to ``end`` with the one at ``at`` left out."""
        return ((self.sums[at] - self.sums[start]) * self.shift[start]
                + (self.sums[end] - self.sums[at + 1]) * self.shift[start + 1])
