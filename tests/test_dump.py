"""Dump-line cutting, validation and loading against the plain-Python rules."""

from __future__ import annotations

import os

import pytest

from brute import file_status, java_split, kind_of, label, loaded, number_of, read_lines
from conftest import sf_dir
from marquee import jobs

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _lines(data_root, folder):
    return read_lines(os.path.join(sf_dir(data_root, folder), "dump_lines.parquet"))


def _tuple(v):
    return tuple(v) if isinstance(v, list) else v


def _rows(df):
    return sorted((tuple(_tuple(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_tsv(spark, data_root, folder):
    want = sorted(((r["line_id"], tuple(java_split(r["line"], "\t")), len(java_split(r["line"], "\t")))
                   for r in _lines(data_root, folder)), key=repr)
    assert _rows(jobs.scan_tsv(spark, sf_dir(data_root, folder))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_lines(spark, data_root, folder):
    want = []
    for r in _lines(data_root, folder):
        lab = label(kind_of(r["file_name"]), r["line"])
        if lab is not None:
            want.append((r["line_id"], r["file_name"], r["line_no"], lab))
    assert _rows(jobs.validate_lines(spark, sf_dir(data_root, folder))) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dump_file_status(spark, data_root, folder):
    st = file_status(_lines(data_root, folder))
    want = sorted(((f, s["kind"], s["line_count"], s["invalid_lines"], s["first_invalid_line_no"], s["accepted"])
                   for f, s in st.items()), key=repr)
    assert _rows(jobs.dump_file_status(spark, sf_dir(data_root, folder))) == want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("kind,job", [("title.basics", jobs.load_title_basics),
                                      ("title.ratings", jobs.load_title_ratings),
                                      ("title.crew", jobs.load_title_crew),
                                      ("name.basics", jobs.load_name_basics)])
def test_loaders(spark, data_root, folder, kind, job):
    want = sorted(loaded(_lines(data_root, folder), kind), key=repr)
    assert _rows(job(spark, sf_dir(data_root, folder))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_ratings(spark, data_root, folder):
    best = {}
    for row in loaded(_lines(data_root, folder), "title.ratings"):
        f, n, tconst, rating, votes = row
        order = (number_of(f), n)
        if tconst not in best or order > best[tconst][0]:
            best[tconst] = (order, (tconst, rating, votes, f, n))
    want = sorted((v for _, v in best.values()), key=repr)
    assert _rows(jobs.latest_ratings(spark, sf_dir(data_root, folder))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_dump_files(spark, data_root, folder):
    lines = _lines(data_root, folder)
    st = file_status(lines)
    heads = {r["file_name"]: r["line"] for r in lines if r["line_no"] == 1}
    want = []
    for kind in {s["kind"] for s in st.values()} & {"title.basics", "title.ratings", "title.crew", "name.basics"}:
        acc = [f for f, s in st.items() if s["kind"] == kind and s["accepted"]]
        first = min(acc, key=lambda f: (number_of(f), f)) if acc else None
        want.append((kind, len(acc), sum(st[f]["line_count"] for f in acc), heads.get(first)))
    assert _rows(jobs.profile_dump_files(spark, sf_dir(data_root, folder))) == sorted(want, key=repr)


def test_rules_on_edge_lines():
    # Made-up lines covering the field and number rules.
    assert java_split("", "\t") == [""]
    assert java_split("\t\t", "\t") == []
    assert label("title.ratings", "t1\t7.5") == "field_count"
    assert label("title.ratings", "t1\t7.5\t10\t\t") is None
    assert label("title.ratings", "\\N\t7.5\t10") == "missing_required"
    assert label("title.ratings", "t1\t7.5\t 10") == "bad_number"
    assert label("title.ratings", "t1\t 75e-1f\t10") is None
    assert label("title.crew", "tconst\tdirectors\twriters") is None
