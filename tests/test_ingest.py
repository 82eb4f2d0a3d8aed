"""Line labels on made-up edge lines, and exactly-once loading across reruns."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from conftest import sf_dir
from marquee import jobs
from marquee.plans.dumps import merge_title_basics
from marquee.schemas import DUMP_LINES, TITLE_BASICS
from marquee.sources import dump, ingest, versioned
from marquee.sources.loaders import DumpLoader

# Made-up dump lines for the tests: (file, line text, expected label or None).
EDGE = [
    ("title.ratings.1.tsv", "t1\t7.5", "field_count"),
    ("title.ratings.1.tsv", "t1\t7.5\t10\tx", "field_count"),
    ("title.ratings.1.tsv", "", "field_count"),
    ("title.crew.1.tsv", "t1\tn1\t", "field_count"),
    ("title.ratings.1.tsv", "\\N\t7.5\t10", "missing_required"),
    ("title.ratings.1.tsv", "t1\t\\N\t10", "missing_required"),
    ("title.ratings.1.tsv", "tconst\taverageRating\tnumVotes", "bad_number"),
    ("title.ratings.1.tsv", "t1\t7.5\t1.0", "bad_number"),
    ("title.ratings.1.tsv", "t1\t7.5\t 10", "bad_number"),
    ("title.ratings.1.tsv", "t1\t7.5\t2147483648", "bad_number"),
    ("title.ratings.2.tsv", "t1\t7.5\t10\t\t", None),
    ("title.ratings.2.tsv", "t2\t 75e-1\t+0010", None),
    ("title.crew.2.tsv", "t1\t\tn1", None),
    ("title.crew.2.tsv", "t1\t,\tn1", None),
    ("title.crew.2.tsv", "tconst\tdirectors\twriters", None),
    ("title.basics.2.tsv", "t9\tmovie\t\"Fir\t\t1\t2018\t\\N\t80\tAction,", None),
]


def _edge_lines(spark):
    rows = [(i, f, i + 1, line) for i, (f, line, _) in enumerate(EDGE)]
    return spark.createDataFrame(rows, DUMP_LINES)


def test_edge_labels(spark):
    got = {r.line_id: r.label for r in dump.validate_lines(_edge_lines(spark)).collect()}
    want = {i: lab for i, (_, _, lab) in enumerate(EDGE) if lab is not None}
    assert got == want


def test_edge_typing(spark):
    loader = DumpLoader(_edge_lines(spark))
    crew = {r.line_no: (r.directors, r.writers) for r in loader.load("title.crew").collect()}
    assert crew == {13: ([""], ["n1"]), 14: ([], ["n1"]), 15: (["directors"], ["writers"])}
    ratings = sorted((r.tconst, r.averageRating, r.numVotes) for r in loader.load("title.ratings").collect())
    assert ratings == [("t1", 7.5, 10), ("t2", 7.5, 10)]
    b = loader.load("title.basics").collect()[0]
    assert (b.primaryTitle, b.originalTitle, b.genres) == ('"Fir', "", ["Action"])


def _stop(*args):
    raise RuntimeError("stopped")


def test_stopped_load_is_repeated_and_finished_one_is_not(spark, monkeypatch):
    lines = _edge_lines(spark)
    path = tempfile.mkdtemp(prefix="ingest-")
    with monkeypatch.context() as m:
        m.setattr(ingest, "_finish", _stop)
        with pytest.raises(RuntimeError):
            ingest.ingest_dump_kind(spark, lines, "title.crew", path)
    assert ingest.read_typed_table(spark, path, "title.crew").count() == 0
    assert ingest.ingest_dump_kind(spark, lines, "title.crew", path).count() == 3
    written = sorted(Path(path).rglob("*.parquet"))
    assert ingest.ingest_dump_kind(spark, lines, "title.crew", path).count() == 3
    assert sorted(Path(path).rglob("*.parquet")) == written
    assert [r.file_name for r in ingest.rejected_files(spark, path).collect()] == ["title.crew.1.tsv"]


def test_file_in_parts_is_refused(spark):
    # Made-up ratings: one file of ten lines that arrives in two halves.
    rows = [(i, "title.ratings.7.tsv", i, f"t{i}\t7.5\t10") for i in range(1, 11)]
    path = tempfile.mkdtemp(prefix="ingest-")
    ingest.load_new_files(spark, spark.createDataFrame(rows[:5], DUMP_LINES), "title.ratings", path)
    with pytest.raises(ValueError, match="title.ratings.7.tsv"):
        ingest.load_new_files(spark, spark.createDataFrame(rows[5:], DUMP_LINES), "title.ratings", path)


def test_files_written_follow_the_data(spark):
    # Made-up ratings: forty dump files of one line each, in two partitions.
    rows = [(i, f"title.ratings.{i}.tsv", 1, f"t{i}\t7.5\t10") for i in range(40)]
    path = tempfile.mkdtemp(prefix="ingest-")
    lines = spark.createDataFrame(rows, DUMP_LINES).coalesce(2)
    assert ingest.ingest_dump_kind(spark, lines, "title.ratings", path).count() == 40
    assert len(list(Path(path, "rows").rglob("*.parquet"))) <= 2


def test_rerun_of_a_load_job_finds_its_table(spark, data_root, monkeypatch):
    d = sf_dir(data_root, "sf0.001")
    first = jobs.load_title_ratings(spark, d)
    want = first.count()
    monkeypatch.setattr(ingest, "_finish", _stop)
    again = jobs.load_title_ratings(spark, d)
    assert sorted(again.inputFiles()) == sorted(first.inputFiles())
    assert again.count() == want > 0


def test_rerun_of_the_title_merge_gives_the_same_table(spark, data_root, monkeypatch):
    d = sf_dir(data_root, "sf0.001")
    first = jobs.upsert_title_basics_from_dump(spark, d)
    monkeypatch.setattr(jobs, "_t", _stop)  # the stored table is only the start of the first run
    again = jobs.upsert_title_basics_from_dump(spark, d)
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_versioned_merge_rerun(spark):
    base = spark.createDataFrame([("t1", "movie", "A", "A", 0, 1990, None, 90, ["Drama"]),
                                  ("t1", "movie", "A", "A", 0, 1990, None, 90, ["Drama"]),
                                  ("t2", "short", "B", "B", 0, 2000, None, 5, None)], TITLE_BASICS)
    dumped = spark.createDataFrame(
        [("title.basics.2.tsv", 1, "t1", "movie", "New", "New", 0, 1991, None, 95, ["Comedy"]),
         ("title.basics.1.tsv", 9, "t1", "movie", "Old", "Old", 0, 1989, None, 80, None)],
        "file_name string, line_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                      for f in TITLE_BASICS.fields))
    root = tempfile.mkdtemp(prefix="versioned-")
    merged = merge_title_basics(base, dumped)
    versioned.commit_version(spark, merged, root)
    once = sorted(map(tuple, versioned.read_current(spark, root, TITLE_BASICS).collect()), key=repr)
    current = versioned.read_current(spark, root, TITLE_BASICS)
    versioned.commit_version(spark, merge_title_basics(current, dumped), root)
    twice = sorted(map(tuple, versioned.read_current(spark, root, TITLE_BASICS).collect()), key=repr)
    assert once == twice
    assert [r[2] for r in once] == ["New", "B"] or sorted(r[2] for r in once) == ["B", "New"]
    assert len(once) == 2
