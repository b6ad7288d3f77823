"""Hashes of words and word shingles for whole batches of texts, without a Python loop over words.

Words are runs of bytes other than ASCII blanks. A word's hash is a polynomial
over its bytes, taken from running sums over the batch, and mixed. All arithmetic
is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed in slices of about this many bytes, which bounds memory; a longer text is a slice of its own.
SLICE_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


@cache
def _slice_powers(base: int) -> np.ndarray:
    return _powers(base, 2 * SLICE_BYTES)


def _power(base: int, size: int) -> np.ndarray:
    """The first powers of ``base``. Only those that a slice of usual size needs are kept."""
    return _slice_powers(base)[:size] if size <= 2 * SLICE_BYTES else _powers(base, size)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of the texts in slices: first row, bytes, and the offset of each text and of the end. Null is empty."""
    column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the number of words of each text, and where each word starts in ``data``."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64), np.zeros(0, np.int64)
    solid = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1]))
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets)), starts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the number of them per text.

    A text of fewer words, but at least one, has a single shingle of all its words.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    left = ends[owner] - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = left > k
        total[inside] += mixed(words[np.flatnonzero(inside) + k] + np.uint64(k + 1)) * np.uint64(2 * k + 3)
    keep = (left >= size) | (np.arange(len(words)) == starts[owner]) if len(words) else np.zeros(0, bool)
    return mixed(total[keep]), np.bincount(owner[keep], minlength=len(counts))


def numbered(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Makes repeated hashes of one owner distinct by their number, so that sets of them count repeats."""
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    at = np.arange(len(h))
    copy = at - np.maximum.accumulate(np.where(new, at, 0))
    result = np.empty_like(hashes)
    result[order] = np.where(copy > 0, mixed(h + copy.astype(np.uint64) * np.uint64(_BASE)), h)
    return result
