"""Document fingerprints that notice the order of the text: Order MinHash.

A text is seen as its runs of ``K`` characters, each numbered by how often it has occurred
before. Every one of ``HASHES`` random orders picks the first ``PICKED`` of these runs; listed
as they stand in the text, they are hashed to one part of the fingerprint. Two texts agree
in a part if they share the picked runs in the same order, so the share of equal parts falls
with the edit distance, where plain MinHash would take shuffled text for the same.

Numbered runs lie on a circle by their hash, and each random order starts at a point of its
own. So a text is sorted once, whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.hashing import BASE, mixed, run_hashes

K = 5
HASHES = 64
PICKED = 2

_STARTS = np.random.default_rng(11).integers(0, 2 ** 64, size=HASHES, dtype=np.uint64)
_LOW, _HALF = np.uint64(2 ** 32 - 1), np.uint64(32)


def _by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper halves of the hashes in ascending order above their places in the text, and these places."""
    ranked = np.sort(hashes & ~_LOW | np.arange(len(hashes), dtype=np.uint64))
    return ranked, (ranked & _LOW).astype(np.int64)


def text_fingerprint(text: str) -> str:
    """Four hexadecimal digits for each random order; all zero for an empty text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(points):
        return "0" * 4 * HASHES
    runs = run_hashes(np.pad(points, (0, max(0, K - len(points)))), K)
    ranked, places = _by_hash(runs)
    at, values = np.arange(len(runs)), ranked >> _HALF
    first = np.maximum.accumulate(np.where(np.concatenate([[True], values[1:] != values[:-1]]), at, 0))
    numbered = np.empty_like(runs)
    numbered[places] = mixed(values + (at - first).astype(np.uint64) * BASE)
    ranked, places = _by_hash(numbered)
    picked = (np.searchsorted(ranked, _STARTS)[:, None] + np.arange(PICKED)) % len(runs)
    parts = np.zeros(HASHES, dtype=np.uint64)
    for column in np.sort(places[picked], axis=1).T:
        parts = mixed(parts * BASE + runs[column])
    return (parts >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text, a string of fixed length; null counts as empty.

    Equal texts have equal fingerprints. A text shorter than a run is one run of its own.
    """
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(text_fingerprint)

    return F.pandas_udf(fingerprints, "string")(F.coalesce(text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal parts of two fingerprints, from 0 to 1; null if either is null."""
    parts = [F.regexp_extract_all(c, F.lit("(.{4})")) for c in (a, b)]
    same = F.filter(F.zip_with(*parts, lambda x, y: x == y), lambda equal: equal)
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / HASHES)
