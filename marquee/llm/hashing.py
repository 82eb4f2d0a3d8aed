"""64-bit hashes of words and runs of words, for whole texts at once."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
FACTOR = np.uint64(0xBF58476D1CE4E5B9)


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(3).integers(0, 2 ** 63, size=256, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * FACTOR
    return h ^ (h >> np.uint64(29))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where words between ASCII white space start and end."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word; a word's bytes count by value and place in the word."""
    starts, ends = word_bounds(text)
    data, at = np.frombuffer(text, dtype=np.uint8), np.arange(len(text))
    first = np.zeros(len(text), dtype=np.int64)
    first[starts] = starts
    place = at - np.maximum.accumulate(first) if len(text) else at
    values = _byte_values()[data] + place.astype(np.uint64) * BASE
    values ^= values >> np.uint64(32)
    values *= FACTOR
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return mixed(sums[ends] - sums[starts])


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` successive words."""
    runs = np.full(max(0, len(hashes) - width + 1), width, dtype=np.uint64)
    for i in range(width):
        runs *= BASE
        runs += hashes[i:i + len(runs)]
    return mixed(runs)
