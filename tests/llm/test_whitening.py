"""Whitened vectors against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import whitening

SCHEMA = "vec_id long, vector array<long>"


def _whitened(spark, rows, components=4):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components).collect()
    return sorted(found, key=lambda r: (r.component, r.vec_id if r.vec_id is not None else -1))


def test_matches_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    matrix = np.floor(rng.normal(size=(400, 6)) * [900, 500, 300, 200, 100, 50] @ rng.normal(size=(6, 6))).astype(int) + 10 ** 9
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6])]
    found = _whitened(spark, [*enumerate(matrix.tolist()), *odd])
    exact = matrix.astype(object) * 400 - matrix.astype(object).sum(axis=0)
    centred = exact.astype(float) / 400
    variances, directions = np.linalg.eigh(centred.T @ centred / 400)
    assert len(found) == 4 * 400 and {r.n for r in found} == {400}
    assert [int(r.deviation) for r in found[:400]] == (exact ** 2).sum(axis=1).tolist()
    for i in range(4):
        rows = found[400 * i:400 * (i + 1)]
        places = centred @ directions[:, -1 - i] / np.sqrt(variances[-1 - i])
        got = np.array([r.whitened for r in rows])
        assert np.abs(got * np.sign(got @ places) - places).max() < 1e-9
        assert rows[0].explained == pytest.approx(variances[-1 - i] / variances.sum())
    assert all(r.identity_error < 1e-9 for r in found)


def test_squares_stay_exact_when_rows_need_groups():
    rows = np.random.default_rng(0).integers(-2 ** 29, 2 ** 29, size=(50, 3))
    total = whitening._pair_squares(rows)
    exact = rows.astype(object)
    assert total[0, 2] == sum((exact[:, 0] + exact[:, 2]) ** 2) and total[1, 1] == sum(exact[:, 1] ** 2)
    with pytest.raises(ValueError):
        whitening._pair_squares(rows * 8)


def test_few_directions_and_several_lengths(spark):
    line = [(i, [i, 2 * i, 0]) for i in range(10)]
    found = _whitened(spark, [*line, (20, [1, 5]), (21, [3, 5]), (None, [3, 5]), (30, [7])])
    assert {r.component for r in found} == {1}
    assert {r.vec_id: r.n for r in found} == {i: 10 for i in range(10)} | {20: 3, 21: 3, None: 3}
    assert _whitened(spark, [(i, [4, 4]) for i in range(5)]) == [] == _whitened(spark, [])
