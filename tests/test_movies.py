"""Title records, duplicate entries, recommendations and changes against brute force."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from brute import loaded, number_of, read_lines
from conftest import assert_same_rows, sf_dir
from marquee import jobs
from marquee.plans import dumps

FOLDERS = ["sf0.001", "odd"]


def _table(data_root, folder, name):
    return pq.read_table(os.path.join(sf_dir(data_root, folder), f"{name}.parquet")).to_pylist()


def _text(v):
    return None if v is None else ",".join(v) if isinstance(v, (list, tuple)) else str(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_changes(spark, data_root, folder):
    cols = ["titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes", "genres"]
    old = {r["tconst"]: tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols)
           for r in _table(data_root, folder, "title_basics")}
    new = {}
    for row in sorted(loaded(read_lines(os.path.join(sf_dir(data_root, folder), "dump_lines.parquet")), "title.basics"),
                      key=lambda r: (number_of(r[0]), r[1])):
        new[row[2]] = row[3:]
    want = {(t, c, _text(a), _text(b), t not in old) for t, rec in new.items()
            for c, a, b in zip(cols, old.get(t, (None,) * 8), rec) if a != b}
    got = [tuple(r) for r in jobs.title_changes(spark, sf_dir(data_root, folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_no_changes_after_merge(spark, data_root):
    d = sf_dir(data_root, "odd")
    assert dumps.title_changes(jobs.upsert_title_basics_from_dump(spark, d),
                               jobs.load_title_basics(spark, d)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_history(spark, data_root, folder):
    records = defaultdict(dict)
    for f, n, tconst, rating, votes in sorted(
            loaded(read_lines(os.path.join(sf_dir(data_root, folder), "dump_lines.parquet")), "title.ratings"),
            key=lambda r: r[1]):
        records[tconst][number_of(f)] = (rating, votes)
    want = []
    for tconst, by_dump in records.items():
        periods = []
        for dump in sorted(by_dump):
            if not periods or periods[-1][1] != by_dump[dump]:
                periods.append((dump, by_dump[dump]))
        ends = [p[0] for p in periods[1:]] + [None]
        want += [(tconst, start, end, *values) for (start, values), end in zip(periods, ends)]
    assert_same_rows(jobs.rating_history(spark, sf_dir(data_root, folder)).collect(), want)


def _directors(crew):
    out = defaultdict(set)
    for r in crew:
        out[r["tconst"]] |= {x for x in r["directors"] or [] if x is not None}
    return out


def _duplicate_groups(basics, crew):
    directors = _directors(crew)
    keys = defaultdict(set)
    for r in basics:
        if r["titleType"] == "movie" and r["startYear"] is not None and r["primaryTitle"] is not None:
            title = re.sub(" +", " ", r["primaryTitle"].lower()).strip(" ")
            for x in directors[r["tconst"]] if title else ():
                keys[title, r["startYear"], x].add(r["tconst"])
    group = {}
    for members in keys.values():
        whole = set().union(*[group.get(m, {m}) for m in members])
        for m in whole:
            group[m] = whole
    return sorted((t, min(g), len(g)) for t, g in group.items() if len(g) > 1)


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.01"])
def test_duplicate_movies(spark, data_root, folder):
    want = _duplicate_groups(_table(data_root, folder, "title_basics"), _table(data_root, folder, "title_crew"))
    assert sorted(tuple(r) for r in jobs.duplicate_movies(spark, sf_dir(data_root, folder)).collect()) == want


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.01"])
def test_similar_movies(spark, data_root, folder):
    features = {r["tconst"]: {("g", x) for x in r["genres"] or [] if x}
                for r in _table(data_root, folder, "title_basics") if r["titleType"] == "movie"}
    for r in _table(data_root, folder, "title_crew"):
        if r["tconst"] in features:
            for role in ("directors", "writers"):
                features[r["tconst"]] |= {(role, x) for x in r[role] or [] if x}
    features = {t: f for t, f in features.items() if f}
    holders = defaultdict(set)
    for t, f in features.items():
        for x in f:
            holders[x].add(t)
    got = {r.tconst: (r.similar, r.similarities) for r in jobs.similar_movies(spark, sf_dir(data_root, folder)).collect()}
    assert got.keys() == features.keys()
    found = best = 0.0
    for t, f in features.items():
        common = defaultdict(int)
        for x in f:
            for o in holders[x]:
                common[o] += 1
        del common[t]
        true = {o: n / (len(f) + len(features[o]) - n) for o, n in common.items()}
        similar, similarities = got[t]
        assert len(set(similar)) == len(similar) <= 10
        assert similarities == sorted((true[o] for o in similar), reverse=True)
        assert [true[o] for o in similar] == similarities
        found += sum(similarities)
        best += sum(sorted(true.values(), reverse=True)[:10])
    assert found >= 0.999 * best
    print(folder, found / best)
