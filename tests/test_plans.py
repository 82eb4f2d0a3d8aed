"""Plan shape: built lazily, evaluated in the JVM, no pair explosion, and independent
of how the input is partitioned."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from conftest import sf_dir
from marquee import jobs
from marquee.plans import analyses
from marquee.sources.tables import read_catalogue

LAZY_JOBS = [
    "genre_runtime_stats", "acclaimed_movies", "acclaimed_movies_distinct", "top_movie_by_decade_genre",
    "prolific_crew", "profile_tables", "scan_tsv", "validate_lines", "dump_file_status", "profile_dump_files",
    "explode_genres", "explode_credits", "titles_with_ratings", "credits_with_names", "crew_of_recent_movies",
    "runtime_stats_by_type", "genre_rating_stats", "vote_weighted_genre_rating", "decade_genre_counts",
    "year_type_counts", "top_title_per_genre", "top_voted_movies_per_year", "titles_by_year_sorted",
    "distinct_titles_per_person", "people_with_min_titles", "person_career_span", "director_writer_pairs",
    "director_movie_ratings", "genre_pairs", "distinct_title_basics", "dangling_references", "duplicate_keys",
    "approx_people_per_decade", "approx_median_runtime_by_genre",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_is_lazy_and_jvm_only(spark, data_root, name):
    spark.sparkContext.setJobGroup("plan-build", "building plans only")
    try:
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup("plan-build"))
        df = getattr(jobs, name)(spark, sf_dir(data_root, "sf0.001"))
        after = len(spark.sparkContext.statusTracker().getJobIdsForGroup("plan-build"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert after == before, "building the plan launched a job"
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    text = buf.getvalue()
    for bad in FORBIDDEN:
        assert bad not in text


@pytest.mark.parametrize("parts", [1, 7])
def test_repartitioning_changes_nothing(spark, data_root, parts):
    tables = read_catalogue(spark, sf_dir(data_root, "sf0.01"))
    moved = {k: v.repartition(parts) for k, v in tables.items()}
    for fn in (lambda t: analyses.genre_runtime_stats(t["title_basics"]),
               lambda t: analyses.top_movie_by_decade_genre(t["title_basics"], t["title_ratings"]),
               lambda t: analyses.prolific_crew(t["title_basics"], t["name_basics"], t["title_crew"])):
        assert fn(moved).collect() == fn(tables).collect()


def test_empty_input(spark, data_root):
    tables = {k: v.limit(0) for k, v in read_catalogue(spark, sf_dir(data_root, "sf0.001")).items()}
    assert analyses.genre_runtime_stats(tables["title_basics"]).collect() == []
    assert analyses.prolific_crew(tables["title_basics"], tables["name_basics"], tables["title_crew"]).collect() == []
    prof = {r.table_name: (r.row_count, r.first_row) for r in analyses.profile_tables(tables).collect()}
    assert prof == {t: (0, None) for t in tables}
