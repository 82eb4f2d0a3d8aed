"""The core analyses against their DuckDB statements, on every data folder."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, sf_dir
from marquee import jobs
from marquee.plans import analyses

FOLDERS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (jobs.genre_runtime_stats, analyses.GENRE_RUNTIME_STATS_SQL, True),
    (jobs.acclaimed_movies, analyses.ACCLAIMED_MOVIES_SQL, False),
    (jobs.acclaimed_movies_distinct, analyses.ACCLAIMED_MOVIES_DISTINCT_SQL, False),
    (jobs.top_movie_by_decade_genre, analyses.TOP_MOVIE_BY_DECADE_GENRE_SQL, True),
    (jobs.prolific_crew, analyses.PROLIFIC_CREW_SQL, True),
    (jobs.profile_tables, analyses.PROFILE_TABLES_SQL, False),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, ordered):
    d = sf_dir(data_root, folder)
    got = job(spark, d).collect()
    assert_same_rows(got, duck_rows(d, sql), places=12, ordered=ordered)
