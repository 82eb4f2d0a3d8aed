"""Fingerprints follow the edit distance and notice the order of a text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.order_minhash import HASHES, fingerprint, likeness, text_fingerprint


def _like(a: str, b: str) -> float:
    a, b = text_fingerprint(a), text_fingerprint(b)
    return sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)) / HASHES


def test_likeness_falls_with_edits_and_with_order():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    text, other = " ".join(words), " ".join(reversed([w[::-1] for w in words]))
    edited = [" ".join(w if rng.random() > share else "new" + w[3:] for w in words) for share in (0.02, 0.2, 0.6)]
    near = [_like(text, e) for e in edited]
    assert 1 > near[0] > near[1] > near[2] and near[0] > 0.7 and _like(text, other) < 0.05
    # The same runs of characters in another order: half of all picked pairs turn around.
    turned = " ".join(reversed(words))
    assert _like(text, turned) < 0.6 < near[0]
    assert _like("ab " * 500, "ab " * 1000) < 0.8


@pytest.mark.parametrize("text", ["", "a", "abcd", "abcde", "\U0001f600é", "same " * 30_000])
def test_any_length_has_a_fingerprint(text):
    assert len(text_fingerprint(text)) == 4 * HASHES and _like(text, text) == 1
    assert _like(text, "!" + text[::-1]) < 1


def test_columns(spark):
    rows = [(1, "some text here", "some text here"), (2, "some text here", "another one"), (3, None, ""), (4, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, a string, b string")
    found = df.select("doc_id", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"),
                      likeness(fingerprint(F.col("a")), F.lit(None).cast("string")).alias("none")).orderBy("doc_id").collect()
    assert [r.near for r in found][::2] == [1.0, 1.0] and found[1].near < 0.2 and found[3].near == 0
    assert all(r.none is None for r in found)
