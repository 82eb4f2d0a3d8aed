"""Communities, triangles and subtotals against a plain Louvain search and DuckDB statements."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck_rows, sf_dir
from marquee import jobs
from marquee.operators.graph import numbered_groups, numbered_links, triangle_counts
from marquee.plans import cube

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalogue_cube(spark, data_root, folder):
    d = sf_dir(data_root, folder)
    assert_same_rows(jobs.catalogue_cube(spark, d).collect(), duck_rows(d, cube.CATALOGUE_CUBE_SQL))


def _modularity(links, group):
    total, inside, ends = sum(links.values()), defaultdict(int), defaultdict(int)
    for (a, b), w in links.items():
        inside[group[a]] += w * (group[a] == group[b])
        ends[group[a]] += w
        ends[group[b]] += w
    return sum(inside[c] / total - (ends[c] / (2 * total)) ** 2 for c in ends)


def _louvain(links):
    """One node at a time, on ever smaller graphs, until nothing moves."""
    rng, near, twice = random.Random(0), defaultdict(lambda: defaultdict(int)), 2 * sum(links.values())
    for (a, b), w in links.items():
        near[a][b] += w
        near[b][a] += w
    member, moved = {n: n for n in near}, True
    while moved:
        group, strength = {n: n for n in near}, {n: sum(near[n].values()) for n in near}
        size, moved, again = dict(strength), False, True
        while again:
            again = False
            for n in rng.sample(sorted(near), len(near)):
                size[group[n]] -= strength[n]
                fit = defaultdict(int, {group[n]: 0})
                for other, w in near[n].items():
                    fit[group[other]] += w * (other != n)
                best = max(fit, key=lambda c: (fit[c] - strength[n] * size[c] / twice, c == group[n]))
                size[best] += strength[n]
                again |= best != group[n]
                group[n] = best
            moved |= again
        moved = len(set(group.values())) < len(near)
        member = {n: group[g] for n, g in member.items()}
        smaller = defaultdict(lambda: defaultdict(int))
        for a, others in near.items():
            for b, w in others.items():
                smaller[group[a]][group[b]] += w
        near = smaller
    return member


def test_crew_communities(spark, data_root):
    d = sf_dir(data_root, "sf0.001")
    titles, people = defaultdict(set), set()
    for r in pq.read_table(os.path.join(d, "title_crew.parquet")).to_pylist():
        ids = {x for x in [*(r["directors"] or []), *(r["writers"] or [])] if x is not None}
        people |= ids
        for pair in combinations(sorted(ids), 2):
            titles[pair].add(r["tconst"])
    links = {pair: len(t) for pair, t in titles.items()}
    found = jobs.crew_communities(spark, d).collect()
    group = {r.nconst: r.community for r in found}
    assert len(found) == len(group) and group.keys() == people
    assert _modularity(links, group) >= 0.95 * _modularity(links, _louvain(links))
    members = defaultdict(set)
    for n, c in group.items():
        members[c].add(n)
    assert all(c == min(m) for c, m in members.items()) and all(r.community_size == len(members[r.community]) for r in found)
    inner = defaultdict(set)
    for a, b in links:
        if group[a] == group[b]:
            inner[a].add(b)
            inner[b].add(a)
    for c, m in members.items():
        reached, open_ends = {c}, [c]
        while open_ends:
            new = inner[open_ends.pop()] - reached
            reached |= new
            open_ends += new
        assert reached == m


def test_links_are_kept_once_and_lead_to_busier_nodes(spark):
    groups = spark.createDataFrame([(["a", "b", "c"],), (["c", "a"],), (["d", "c"],), (["e"],), ([],)], "members array<string>")
    nodes, lists = numbered_groups(groups)
    number = {r.node: r.number for r in nodes.collect()}
    assert sorted(number, key=number.get) == ["e", "d", "b", "a", "c"]
    links = numbered_links(lists)
    name = {n: node for node, n in number.items()}
    assert sorted((name[r.low], name[r.high]) for r in links.collect()) == [("a", "c"), ("b", "a"), ("b", "c"), ("d", "c")]
    found = {name[r.number]: (r.degree, r.triangles) for r in triangle_counts(links).collect()}
    assert found == {"a": (2, 1), "b": (2, 1), "c": (3, 1), "d": (1, 0)}
