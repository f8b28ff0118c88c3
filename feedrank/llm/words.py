"""Words of whole Arrow batches of texts as 64-bit hashes, without a Python loop.

ASCII letters are lower-cased; a word is a run of bytes other than the space and the
controls from tab to carriage return. A word's hash is a polynomial in its bytes, taken
from running sums over the text, so its cost does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


@dataclass
class Words:
    """The words of consecutive texts. ``bounds[i]:bounds[i + 1]`` are those of text i,
    ``starts`` and ``ends`` their places in ``data``, whose texts are cut by ``texts``."""

    first: int
    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def lowered(self) -> bytes:
        return _LOWER[self.data].tobytes()


def words_of(column: pa.Array, piece: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a batch's texts, about ``piece`` bytes of text at a time; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, at, raw = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + piece, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        texts = offsets[row : stop + 1] - offsets[row]
        data = whole[offsets[row] : offsets[stop]]
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)  # a text begins here
        edge[texts] = True
        before = np.concatenate(([False], inside[:-1])) if len(data) else inside
        after = np.concatenate((inside[1:], [False])) if len(data) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        power, inverse = power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * power[: len(data)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(row, data, texts, starts, ends, np.searchsorted(starts, texts), hashes)
        row = stop
