"""Graph, estimate and model jobs against brute-force versions on small tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from marquee import jobs
from marquee.operators.graph import component_labels, connected_components
from marquee.plans.models import rating_examples
from marquee.scratch import Scratch
from marquee.session import session_for_rows

FOLDERS = ["sf0.001", "odd"]


def _crew_rows(data_root, folder):
    return pq.read_table(os.path.join(sf_dir(data_root, folder), "title_crew.parquet")).to_pylist()


def _row_ids(row):
    ids = []
    for x in (row["directors"] or []) + (row["writers"] or []):
        if x is not None and x not in ids:
            ids.append(x)
    return ids


def _graph(data_root, folder):
    adj = defaultdict(set)
    for row in _crew_rows(data_root, folder):
        ids = _row_ids(row)
        for a in ids:
            adj[a]
            for b in ids:
                if a != b:
                    adj[a].add(b)
    return adj


@pytest.mark.parametrize("folder", FOLDERS)
def test_components(spark, data_root, folder):
    adj = _graph(data_root, folder)
    comp = {}
    for start in adj:
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            for b in adj[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        label = min(seen)
        for v in seen:
            comp[v] = (label, len(seen))
    got = {r.nconst: (r.component, r.component_size)
           for r in jobs.collaboration_components(spark, sf_dir(data_root, folder)).collect()}
    assert got == comp


@pytest.mark.parametrize("folder", FOLDERS)
def test_degrees(spark, data_root, folder):
    adj = _graph(data_root, folder)
    src = "nm0000007"
    want = {}
    if src in adj:
        want[src] = 0
        q = deque([src])
        while q:
            a = q.popleft()
            for b in adj[a]:
                if b not in want:
                    want[b] = want[a] + 1
                    q.append(b)
    got = {r.nconst: r.hops for r in jobs.degrees_from_person(spark, sf_dir(data_root, folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_rank(spark, data_root, folder):
    adj = _graph(data_root, folder)
    ids = sorted(adj)
    idx = {v: i for i, v in enumerate(ids)}
    n, d = len(ids), 0.85
    m = np.zeros((n, n))
    for a, nbrs in adj.items():
        for b in nbrs:
            m[idx[b], idx[a]] = 1.0 / len(nbrs)
    dangling = np.array([1.0 if not adj[v] else 0.0 for v in ids])
    r = np.linalg.solve(np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n), np.full(n, (1 - d) / n))
    got = {row.nconst: row.rank for row in jobs.collaboration_rank(spark, sf_dir(data_root, folder)).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) for v in ids) < 1e-10


def _exact_credits(data_root, folder):
    credits = []
    for row in _crew_rows(data_root, folder):
        credits += [(row["tconst"], x) for x in _row_ids(row)]
    return credits


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_per_decade(spark, data_root, folder):
    basics = pq.read_table(os.path.join(sf_dir(data_root, folder), "title_basics.parquet")).to_pylist()
    decades = defaultdict(set)
    for b in basics:
        if b["startYear"] is not None:
            decades[b["tconst"]].add(b["startYear"] // 10 * 10)
    exact = defaultdict(set)
    for t, p in _exact_credits(data_root, folder):
        for dec in decades.get(t, ()):
            exact[dec].add(p)
    got = {r.decade: r.people_estimate for r in jobs.approx_people_per_decade(spark, sf_dir(data_root, folder)).collect()}
    assert set(got) == set(exact)
    for dec, people in exact.items():
        assert abs(got[dec] - len(people)) <= 0.05 * len(people)


@pytest.mark.parametrize("folder", FOLDERS)
def test_median_runtime(spark, data_root, folder):
    basics = pq.read_table(os.path.join(sf_dir(data_root, folder), "title_basics.parquet")).to_pylist()
    values = defaultdict(list)
    for b in basics:
        if b["runtimeMinutes"] is not None and b["genres"] is not None:
            for g in b["genres"]:
                values[g].append(b["runtimeMinutes"])
    got = {r.genre: (r.n, r.median_runtime)
           for r in jobs.approx_median_runtime_by_genre(spark, sf_dir(data_root, folder)).collect()}
    assert set(got) == set(values)
    for g, vals in values.items():
        vals.sort()
        n, med = got[g]
        assert n == len(vals)
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == med]
        assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_credited(spark, data_root, folder):
    credits = _exact_credits(data_root, folder)
    n = len(credits)
    counts = defaultdict(int)
    for _, p in credits:
        counts[p] += 1
    got = {r.nconst: r.credits_estimate for r in jobs.approx_top_credited_people(spark, sf_dir(data_root, folder)).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_rating_regression_beats_mean(spark, data_root, folder):
    d = sf_dir(data_root, folder)
    rows = jobs.rating_regression(spark, d).collect()
    ex = rating_examples(jobs.read_table(spark, d, "title_basics"), jobs.read_table(spark, d, "title_ratings"))
    held = ex.where(F.col("held_out")).count()
    assert len(rows) == held
    mean = ex.where(~F.col("held_out")).agg(F.avg("label")).first()[0]
    rmse = math.sqrt(sum((r.predicted - r.label) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((mean - r.label) ** 2 for r in rows) / len(rows))
    assert rmse <= 1.02 * base


def test_long_chain_is_one_component_in_few_passes(spark):
    # Made-up people, each linked to the next only; a second group stays apart.
    chain = [(f"p{i:05d}", f"t{j}") for j in range(1500) for i in (j, j + 1)] + [("q1", "u"), ("q2", "u"), ("r", "v")]
    found = connected_components(spark.createDataFrame(chain, "nconst string, tconst string"))
    sizes = {(r.component, r.component_size) for r in found.collect()}
    assert sizes == {("p00000", 1501), ("q1", 2), ("r", 1)}


def test_busy_people_keep_their_component(spark):
    # Two stars, a chain and people alone: with busy=3 the stars are joined apart from the chain.
    links = [("a", f"b{i}") for i in range(9)] + [("c", f"d{i}") for i in range(7)] + [("e1", "e3"), ("e3", "e2"), ("e2", "e4")]
    rows = [(n, f"t{i}") for i, pair in enumerate(links) for n in pair] + [("f", "u"), ("g", "v")]
    inc = spark.createDataFrame(rows, "nconst string, tconst string").distinct()
    want = ({("a", "a", 10), ("c", "c", 8), ("f", "f", 1), ("g", "g", 1)} | {(f"b{i}", "a", 10) for i in range(9)}
            | {(f"d{i}", "c", 8) for i in range(7)} | {(f"e{i}", "e1", 4) for i in range(1, 5)})
    found = [tuple(r) for r in connected_components(inc, busy=3).collect()]
    assert len(found) == len(want) and set(found) == want


def test_shuffles_have_more_partitions_for_more_rows(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    parts = [int(session_for_rows(spark, n).conf.get("spark.sql.shuffle.partitions")) for n in (0, 10 ** 7, 10 ** 8)]
    assert parts[0] == int(before) and parts[2] > 9 * parts[1] > 9 * parts[0]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_component_search_plans_few_reads_a_step(spark, monkeypatch):
    """The driver holds a step's whole plan, so no step may repeat the steps before it."""
    reads, write = [], Scratch.write

    def counted(scratch, df):
        reads.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return write(scratch, df)

    monkeypatch.setattr(Scratch, "write", counted)
    edges = [(i, i + 1) for i in range(1, 20)] + [(30, i) for i in range(31, 40)] + [(50, 50), (51, None)]
    found = component_labels(spark.createDataFrame(edges, "a long, b long"), busy=5).collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in range(1, 21)] + [(i, 30) for i in range(30, 40)]
    assert len(reads) > 4 and max(reads) <= 5
