"""Word shingles and SuperMinHash signatures of whole texts, computed block by block.

SuperMinHash gives every shingle one random permutation of the signature's positions.
The shingle visits the positions in that order, and its rank there, plus a random
fraction, competes for the position's minimum. Ranks of one shingle are distinct, so
positions are negatively correlated and the similarity estimate has less variance than
that of independent hashes. A position filled while shingles visit their k-th position
can't be beaten later, so a text is finished as soon as all its positions are filled;
long texts stop after the first step. All shingles of a block take each step together.
"""

from __future__ import annotations

import numpy as np

from .bytescan import mix64, word_hashes

SHINGLE = 5
# A prime, so that (start + step * k) mod POSITIONS runs through all positions.
POSITIONS = 163
ROWS = 5
BANDS = 32

_LANES = mix64(np.arange(64)) | np.uint64(1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes, and the texts' ranges in them.

    A text of one to four words has one shingle, its whole sequence; one without words has none.
    """
    words, ranges = word_hashes(data, offsets)
    rolled = np.zeros(max(len(words) - SHINGLE + 1, 0), dtype=np.uint64)
    for j in range(SHINGLE):
        rolled += _LANES[j] * words[j : j + len(rolled)]
    rolled = mix64(rolled)
    sets = []
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(rolled[a : b - SHINGLE + 1]))
        elif b > a:
            short = (words[a:b] * _LANES[SHINGLE : SHINGLE + b - a]).sum(dtype=np.uint64)
            sets.append(mix64(np.array([short + np.uint64(b - a)])))
        else:
            sets.append(words[:0])
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    return np.concatenate(sets or [words[:0]]), np.concatenate([[0], np.cumsum(sizes)])


def signatures(shingles: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """One row of POSITIONS minima per text: the rank in the upper bits, the fraction below."""
    n = len(ranges) - 1
    minima = np.full((n, POSITIONS), _EMPTY)
    flat = minima.reshape(-1)
    sizes = np.diff(ranges)
    text = np.repeat(np.arange(n), sizes)
    first = (shingles % np.uint64(POSITIONS)).astype(np.int64)
    stride = ((shingles >> np.uint64(32)) % np.uint64(POSITIONS - 1)).astype(np.int64) + 1
    left, k, width = shingles, 0, 1
    while len(left) and k < POSITIONS:
        width = min(width, POSITIONS - k)
        ranks = np.arange(k, k + width)
        cells = (first[:, None] + stride[:, None] * ranks) % POSITIONS + text[:, None] * POSITIONS
        fractions = mix64(left[:, None] + _LANES[1] * ranks.astype(np.uint64)) >> np.uint64(8)
        fractions |= ranks.astype(np.uint64) << np.uint64(56)
        np.minimum.at(flat, cells.ravel(), fractions.ravel())
        k += width
        open_text = (minima == _EMPTY).any(axis=1)
        keep = open_text[text]
        left, first, stride, text = left[keep], first[keep], stride[keep], text[keep]
        width = width * 2 if k >= 8 else 1
    return minima


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band of ROWS positions; equal bands give equal keys."""
    used = minima[:, : BANDS * ROWS].reshape(len(minima), BANDS, ROWS)
    keys = (used * _LANES[:ROWS]).sum(axis=2, dtype=np.uint64)
    return mix64(keys + _LANES[8] * np.arange(BANDS, dtype=np.uint64))
