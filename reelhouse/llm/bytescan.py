"""Vectorised scans over the UTF-8 bytes of whole texts, for tasks that receive Arrow batches.

Texts are read straight from Arrow's buffers in blocks of bounded size, so memory stays
flat however many rows a batch holds. A word is a maximal run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return; only A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x += _ODD
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept between calls and extended when needed."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


_BYTE = mix64(np.arange(256))
_BYTE[SPACE] = 0
LOWER_BYTE_VALUE = _BYTE[LOWER]


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of at most ``limit`` bytes; one longer
    text is a run of its own, and every text is whole."""
    data, offsets = texts_of(column)
    row = 0
    while row < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(offsets) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and each text's range in those lists.

    ``breaks`` marks the byte values that end a word.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    word = ~breaks[data]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    before = np.empty(len(data), dtype=bool)
    before[0] = False
    before[1:] = word[:-1]
    before[firsts] = False
    after = np.empty(len(data), dtype=bool)
    after[-1] = False
    after[:-1] = word[1:]
    after[firsts[1:] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_dictionary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a block and, for each word, its place among them. ``starts`` and
    ``ends`` must be all spans that ``word_spans`` gives for the same breaks."""
    letters = data[~breaks[data]]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    encoded = words.dictionary_encode()
    return encoded.dictionary.cast(pa.large_string()), encoded.indices.to_numpy().astype(np.int64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per lower-cased word, and each text's range of words.

    The hash is a polynomial in random byte values, summed over all words at once: the
    position's power is divided out again with the base's inverse, so equal words hash
    alike wherever they stand.
    """
    starts, ends, ranges = word_spans(data, offsets)
    return span_hashes(data, starts, ends), ranges


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words at ``starts`` (ascending), worked through in bounded pieces."""
    out = np.empty(len(starts), dtype=np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    a = 0
    while a < len(starts):
        b = max(int(np.searchsorted(starts, starts[a] + BLOCK_BYTES)), a + 1)
        base, n = starts[a], ends[b - 1] - starts[a]
        values = LOWER_BYTE_VALUE[data[base : base + n]]
        values *= _powers(_BASE, n)
        at = starts[a:b] - base
        out[a:b] = np.add.reduceat(values, at) * _powers(inverse, n)[at]
        a = b
    return mix64(out)
