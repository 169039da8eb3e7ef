"""Many texts as flat numpy arrays: bytes, words and fingerprints without a Python loop per word.

A word is a run of bytes other than space and the control characters 9 to 13.
Fingerprints are polynomial hashes modulo 2**64 over a fixed random table,
so they agree between tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
TABLE = np.random.default_rng(20240229).integers(1, MASK, size=256, dtype=np.uint64, endpoint=True)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit fingerprints over all bits (one-to-one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of ``values[s:e]`` (uint64) for each pair of bounds, whatever their position."""
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, n), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(pow(BASE, -1, 1 << 64), n + 1)[starts])


@dataclass
class Words:
    """Words of several texts laid end to end."""

    raw: np.ndarray      # bytes of all texts, with a space around each
    begin: np.ndarray    # first byte of each text in raw
    start: np.ndarray    # first byte of each word in raw
    end: np.ndarray      # byte after each word
    first: np.ndarray    # first word of each text, and the number of words at the end

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.begin)), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return range_hashes(TABLE[self.raw], self.start, self.end)


def words_of(texts: list[bytes]) -> Words:
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begin = np.concatenate(([0], np.cumsum(lengths + 1)[:-1])) + 1 if texts else lengths
    space = SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    first = np.append(np.searchsorted(start, begin), len(start))
    return Words(raw, begin, start, end, first)


def text_batches(batches: Iterator[pa.RecordBatch], column: str,
                 size: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the input with about ``size`` bytes of text each, and their texts as UTF-8.

    Null texts come as empty ones. A longer text comes alone and whole.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary()).to_pylist()
        at = held = 0
        for i, text in enumerate(texts):
            held += len(text or b"")
            if held >= size or i + 1 == len(texts):
                yield batch.slice(at, i + 1 - at), [t or b"" for t in texts[at:i + 1]]
                at, held = i + 1, 0
