"""Teams of people who keep working together, against all intersections of crews."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from marquee import jobs
from marquee.plans.teams import frequent_crews


def _teams(crews: dict[str, set], min_titles: int = 3) -> dict[tuple, int]:
    shared: set[frozenset] = set()
    for crew in map(frozenset, crews.values()):
        if len(crew) > 2:
            shared |= {crew} | {both for both in (crew & team for team in shared) if len(both) > 2}
    holders: dict[str, set] = {}
    for title, crew in crews.items():
        for person in crew:
            holders.setdefault(person, set()).add(title)
    titles = {tuple(sorted(team)): len(set.intersection(*(holders[p] for p in team))) for team in shared}
    return {team: n for team, n in titles.items() if n >= min_titles}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_frequent_crews(spark, data_root, folder):
    crews = {r["tconst"]: {x for x in (r["directors"] or []) + (r["writers"] or []) if x is not None}
             for r in pq.read_table(os.path.join(sf_dir(data_root, folder), "title_crew.parquet")).to_pylist()}
    got = [(tuple(r.people), r.titles) for r in jobs.frequent_crews(spark, sf_dir(data_root, folder)).collect()]
    assert len(got) == len(dict(got)) and dict(got) == _teams(crews)


def test_teams_that_overlap(spark):
    # Made-up crews of up to seven out of nine people, one of whom is on every title.
    rng = random.Random(5)
    rows = [(f"t{i}", ["p0", None, *rng.sample([f"p{j}" for j in range(1, 9)], rng.randint(0, 6))]) for i in range(60)]
    crew = spark.createDataFrame([(t, ids[:3], ids[2:]) for t, ids in rows + rows[:9]],
                                 "tconst string, directors array<string>, writers array<string>")
    want = _teams({t: {x for x in ids if x} for t, ids in rows})
    got = [(tuple(r.people), r.titles) for r in frequent_crews(crew).collect()]
    assert len(got) == len(dict(got)) and dict(got) == want and len(want) > 50
