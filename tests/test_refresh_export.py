"""Refreshing the whole catalogue from dump files and exporting it as dump files, against plain Python."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from brute import LAYOUT, label, loaded, number_of, read_lines, typed
from conftest import sf_dir
from marquee import jobs
from marquee.schemas import LAYOUTS, TITLE_BASICS
from marquee.sources.loaders import DumpLoader
from marquee.sources.tsv import exported_lines, read_dump_files

FOLDERS = ["sf0.001", "odd"]


def _plain(row) -> tuple:
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def _stored(data_root, folder, table):
    return [_plain(r.values()) for r in pq.read_table(os.path.join(sf_dir(data_root, folder), f"{table}.parquet")).to_pylist()]


def _refreshed(data_root, folder, kind):
    """The refreshed rows and the row of counts of one table."""
    stored = _stored(data_root, folder, LAYOUTS[kind].table)
    latest = {r[2]: r[2:] for r in sorted(loaded(read_lines(os.path.join(sf_dir(data_root, folder), "dump_lines.parquet")), kind),
                                          key=lambda r: (number_of(r[0]), r[1]))}
    known = {r[0] for r in stored}
    changed = {r[0] for r in stored if r[0] in latest and r != latest[r[0]]}
    rows = [r for r in stored if r[0] not in latest] + list(latest.values())
    return rows, (len(rows), len(latest.keys() - known), len(changed), len(latest.keys() & known - changed))


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_catalogue(spark, data_root, folder):
    root = tempfile.mkdtemp(prefix="refreshed-") + "/catalogue"
    counts = {r.table_name: tuple(r)[1:] for r in jobs.refresh_catalogue(spark, sf_dir(data_root, folder), root).collect()}
    tables = jobs.refreshed_catalogue(spark, root)
    for kind, layout in LAYOUTS.items():
        rows, want = _refreshed(data_root, folder, kind)
        assert counts[layout.table] == want
        assert Counter(_plain(r) for r in tables[layout.table].collect()) == Counter(rows)
    assert len(counts) == 4 and any(c[2] for c in counts.values())
    written = sorted(Path(root).rglob("*.parquet"))
    again = {r.table_name: tuple(r)[1:] for r in jobs.refresh_catalogue(spark, sf_dir(data_root, folder), root).collect()}
    assert again == {t: (n, 0, 0, added + changed + same) for t, (n, added, changed, same) in counts.items()}
    assert sorted(Path(root).rglob("*.parquet")) == written


def _text(value) -> str:
    if value is None:
        return "\\N"
    if isinstance(value, tuple):
        return ",".join("\\N" if x is None else x for x in value) if value else ","
    return str(np.float32(value)) if isinstance(value, float) else str(value)


def _line(kind, row):
    line = "\t".join(map(_text, row))
    fits = not {"\n", "\r"} & set(line) and label(kind, line) is None and typed(kind, line) == row
    return line if fits else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_dump_files(spark, data_root, folder):
    target = tempfile.mkdtemp(prefix="exported-")
    got = Counter(map(tuple, jobs.export_dump_files(spark, sf_dir(data_root, folder), target).collect()))
    want = Counter((LAYOUTS[kind].table, row[0], _line(kind, row))
                   for kind in LAYOUT for row in _stored(data_root, folder, LAYOUTS[kind].table))
    assert got == want
    loader = DumpLoader(read_dump_files(spark, target + "/*/*.tsv"))
    assert loader.rejected_files().count() == 0
    for kind in LAYOUT:
        fits = Counter(row for row in _stored(data_root, folder, LAYOUTS[kind].table) if _line(kind, row) is not None)
        assert Counter(_plain(r) for r in loader.table(kind).collect()) == fits


def test_rows_that_the_format_can_not_hold(spark):
    # Made-up titles; each but the first two has one value that would load as another.
    good = ("t1", "movie", '"A', "", 0, 1990, None, 90, ["Drama", "War"])
    values = [{}, {8: []}, {8: ["Drama", ""]}, {8: [""]}, {8: [None]}, {8: ["a,b"]}, {2: "a\tb"}, {2: "a\nb"}, {3: "a\r"}, {2: "\\N"}]
    rows = [tuple(v.get(i, x) for i, x in enumerate(good)) for v in values]
    found = [r.line for r in exported_lines(spark.createDataFrame(rows, TITLE_BASICS).coalesce(1), "title.basics").collect()]
    start = 't1\tmovie\t"A\t\t0\t1990\t\\N\t90\t'
    assert found == [start + "Drama,War", start + ","] + [None] * 8
