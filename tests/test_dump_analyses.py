"""Questions answered from dump files, against SQL and plain Python over independently parsed records."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brute import loaded, number_of, read_lines
from conftest import assert_same_rows, sf_dir
from marquee import jobs
from marquee.plans import analyses

KINDS = ("title.basics", "title.ratings", "title.crew", "name.basics")

CASES = [
    (jobs.genre_runtime_stats_from_dump, analyses.GENRE_RUNTIME_STATS_SQL),
    (jobs.acclaimed_movies_from_dump, analyses.ACCLAIMED_MOVIES_SQL),
    (jobs.top_movie_by_decade_genre_from_dump, analyses.TOP_MOVIE_BY_DECADE_GENRE_SQL),
    (jobs.prolific_crew_from_dump, analyses.PROLIFIC_CREW_SQL),
]


def _records(folder, kind):
    rows = loaded(read_lines(os.path.join(folder, "dump_lines.parquet")), kind)
    return sorted(rows, key=lambda r: (number_of(r[0]), r[1]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_core_analyses(spark, data_root, folder):
    d = sf_dir(data_root, folder)
    con = duckdb.connect()
    for kind in KINDS:
        name = kind.replace(".", "_")
        schema = pq.read_schema(os.path.join(d, f"{name}.parquet"))
        con.register(name, pa.Table.from_pylist([dict(zip(schema.names, r[2:])) for r in _records(d, kind)], schema=schema))
    for job, sql in CASES:
        assert_same_rows(job(spark, d).collect(), con.execute(sql).fetchall(), places=5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_records_reach_titles(spark, data_root, folder):
    d = sf_dir(data_root, folder)
    titles = pq.read_table(os.path.join(d, "title_basics.parquet")).to_pylist()
    rating = {r[2]: r[3:] for r in _records(d, "title.ratings")}
    want = [(t["tconst"], t["titleType"], t["primaryTitle"], t["startYear"], *rating[t["tconst"]])
            for t in titles if t["tconst"] in rating]
    assert_same_rows(jobs.titles_with_latest_rating(spark, d).collect(), want)
    latest = {r[2]: r[2:] for r in _records(d, "title.basics")}
    want = [tuple(t.values()) for t in titles if t["tconst"] not in latest] + list(latest.values())
    assert_same_rows(jobs.upsert_title_basics_from_dump(spark, d).collect(), want)
