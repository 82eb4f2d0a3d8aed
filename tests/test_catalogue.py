"""Catalogue questions against their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, sf_dir
from marquee import jobs
from marquee.plans import catalogue as c

FOLDERS = ["sf0.001", "odd", "sf0.01"]

CASES = [
    ("explode_genres", c.EXPLODE_GENRES_SQL, False),
    ("explode_credits", c.EXPLODE_CREDITS_SQL, False),
    ("titles_with_ratings", c.TITLES_WITH_RATINGS_SQL, False),
    ("credits_with_names", c.CREDITS_WITH_NAMES_SQL, False),
    ("crew_of_recent_movies", c.CREW_OF_RECENT_MOVIES_SQL, False),
    ("runtime_stats_by_type", c.RUNTIME_STATS_BY_TYPE_SQL, True),
    ("genre_rating_stats", c.GENRE_RATING_STATS_SQL, True),
    ("vote_weighted_genre_rating", c.VOTE_WEIGHTED_GENRE_RATING_SQL, False),
    ("decade_genre_counts", c.DECADE_GENRE_COUNTS_SQL, False),
    ("year_type_counts", c.YEAR_TYPE_COUNTS_SQL, False),
    ("top_title_per_genre", c.TOP_TITLE_PER_GENRE_SQL, True),
    ("top_voted_movies_per_year", c.TOP_VOTED_MOVIES_PER_YEAR_SQL, False),
    ("titles_by_year_sorted", c.TITLES_BY_YEAR_SORTED_SQL, True),
    ("distinct_titles_per_person", c.DISTINCT_TITLES_PER_PERSON_SQL, False),
    ("people_with_min_titles", c.PEOPLE_WITH_MIN_TITLES_SQL, True),
    ("person_career_span", c.PERSON_CAREER_SPAN_SQL, False),
    ("director_writer_pairs", c.DIRECTOR_WRITER_PAIRS_SQL, False),
    ("director_movie_ratings", c.DIRECTOR_MOVIE_RATINGS_SQL, False),
    ("genre_pairs", c.GENRE_PAIRS_SQL, False),
    ("distinct_title_basics", c.DISTINCT_TITLE_BASICS_SQL, False),
    ("dangling_references", c.DANGLING_REFERENCES_SQL, False),
    ("duplicate_keys", c.DUPLICATE_KEYS_SQL, False),
    ("genre_runtime_stats_by_decade", c.GENRE_RUNTIME_STATS_BY_DECADE_SQL, True),
    ("rated_share_by_type", c.RATED_SHARE_BY_TYPE_SQL, False),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[x[0] for x in CASES])
def test_matches_sql(spark, data_root, folder, name, sql, ordered):
    d = sf_dir(data_root, folder)
    got = getattr(jobs, name)(spark, d).collect()
    assert_same_rows(got, duck_rows(d, sql), places=9, ordered=ordered)
