"""Runnable jobs: each takes a session and the folder holding the catalogue's
Parquet tables (``title_basics.parquet``, ..., ``dump_lines.parquet``) and returns
the lazy result of one question. They are thin: the work lives in ``marquee.plans``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import analyses, catalogue, cube, dumps, estimates, graphs, models, movies, people, report, search, teams
from marquee.schemas import LAYOUTS, TABLE_SCHEMAS, TITLE_BASICS
from marquee.scratch import Scratch
from marquee.session import derived_table_path, scratch_path, session_for_rows
from marquee.sources import dump as dump_lines_ops
from marquee.sources import ingest, tsv, versioned
from marquee.sources.loaders import DumpLoader
from marquee.sources.tables import read_catalogue, read_table, table_path

log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _spread(spark: SparkSession, data_dir: str, name: str) -> SparkSession:
    """A session for steps that sort or gather all of a table: their tasks stay as small when it grows."""
    return session_for_rows(spark, _t(spark, data_dir, name).count())


def genre_runtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.genre_runtime_stats(_t(spark, data_dir, "title_basics"))


def acclaimed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.acclaimed_movies(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_ratings"))


def acclaimed_movies_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.acclaimed_movies_distinct(_t(spark, data_dir, "title_basics"),
                                              _t(spark, data_dir, "title_ratings"))


def top_movie_by_decade_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.top_movie_by_decade_genre(_t(spark, data_dir, "title_basics"),
                                              _t(spark, data_dir, "title_ratings"))


def prolific_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.prolific_crew(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "name_basics"),
                                  _t(spark, data_dir, "title_crew"))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.profile_tables(read_catalogue(spark, data_dir))


# --- dump files -------------------------------------------------------------------


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump_lines_ops.scan_tsv(_dump(spark, data_dir))


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump_lines_ops.validate_lines(_dump(spark, data_dir))


def dump_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump_lines_ops.dump_file_status(_dump(spark, data_dir))


def _ingest(spark: SparkSession, data_dir: str, kind: str, table: str | None) -> DataFrame:
    """Load one kind's new files into its typed table.

    Without a path for it, the table belongs to the dump lines as they are now: a rerun
    after a stop finds it again and loads only what is missing.
    """
    if table is None:
        table = derived_table_path(spark, LAYOUTS[kind].table, table_path(data_dir, "dump_lines"))
    return ingest.ingest_dump_kind(spark, _dump(spark, data_dir), kind, table)


def load_title_basics(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "title.basics", table)


def load_title_ratings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "title.ratings", table)


def load_title_crew(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "title.crew", table)


def load_name_basics(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "name.basics", table)


def profile_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.profile_dump_files(_dump(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.latest_ratings(DumpLoader(_dump(spark, data_dir), ["title.ratings"]).load("title.ratings"))


def genre_runtime_stats_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.DumpAnalyses(_dump(spark, data_dir), ["title.basics"]).genre_runtime_stats()


def acclaimed_movies_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.DumpAnalyses(_dump(spark, data_dir), ["title.basics", "title.ratings"]).acclaimed_movies()


def top_movie_by_decade_genre_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.DumpAnalyses(_dump(spark, data_dir),
                              ["title.basics", "title.ratings"]).top_movie_by_decade_genre()


def prolific_crew_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.DumpAnalyses(_dump(spark, data_dir),
                              ["title.basics", "title.crew", "name.basics"]).prolific_crew()


def titles_with_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.titles_with_latest_rating(_t(spark, data_dir, "title_basics"), latest_ratings(spark, data_dir))


def top_movie_by_decade_genre_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.top_movie_by_decade_genre_latest(_t(spark, data_dir, "title_basics"),
                                                  latest_ratings(spark, data_dir))


def upsert_title_basics_from_dump(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge accepted title dumps into the title table and commit it as its new version.

    The stored title table is the version before the first. A rerun finds that the same
    records change nothing in the current version, and writes none.
    """
    if root is None:
        root = derived_table_path(spark, "merged_title_basics", table_path(data_dir, "title_basics"),
                                  table_path(data_dir, "dump_lines"))
    base = versioned.read_current(spark, root, TITLE_BASICS)
    dumped = DumpLoader(_dump(spark, data_dir), ["title.basics"]).load("title.basics")
    if base is None:
        base = _t(spark, data_dir, "title_basics")
    elif not dumps.count_replaced(base, dumps.latest_records(dumped, "tconst"), "tconst").where(dumps.REPLACES_ANY).count():
        return base
    versioned.commit_version(spark, dumps.merge_title_basics(base, dumped), root)
    return versioned.read_current(spark, root, TITLE_BASICS)


def refresh_catalogue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the accepted dump files of all kinds into the four typed tables and report what changed.

    The latest dumped record of a key replaces all its stored rows. The refreshed tables are
    committed together as the next version at ``root`` (``refreshed_catalogue`` reads them),
    so a run that stops leaves the version before it. The next run starts from the newest
    version; without new records it writes none. Without ``root``, the stored tables are
    refreshed into a new folder.

    Returns ``table_name, row_count, added_keys, changed_keys, unchanged_keys``.
    """
    root = root or scratch_path(spark, "refreshed-catalogue")
    scratch = Scratch(spark, "latest-records")
    current = refreshed_catalogue(spark, root)
    loader = DumpLoader(_dump(spark, data_dir))
    loader.report_rejected()
    latest = {layout.table: scratch.write(dumps.latest_records(loader.load(kind), layout.schema.fieldNames()[0]))
              for kind, layout in LAYOUTS.items()}
    tables, counts = dumps.refresh_tables(current or read_catalogue(spark, data_dir), latest)
    counts = scratch.write(counts)
    if current is None or counts.where(dumps.REPLACES_ANY).count():
        versioned.commit_version(spark, tables, root)
    for records in latest.values():
        scratch.drop(records)
    return counts.drop("stored_count")


def refreshed_catalogue(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The four tables as ``refresh_catalogue`` last left them at ``root``, by name; None before its first run."""
    return versioned.read_current_tables(spark, root, TABLE_SCHEMAS)


def export_dump_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the typed tables as dump files, in one new folder per kind under ``folder``.

    Returns ``table_name, id, line`` for every row. Rows that the format can't hold have a
    null line and are in no file; their number is logged.
    """
    folder = folder or scratch_path(spark, "exported-dumps")
    lines = Scratch(spark, "exported-lines").write(reduce(DataFrame.union, [
        tsv.exported_lines(_t(spark, data_dir, layout.table), kind).select(F.lit(layout.table).alias("table_name"), "*")
        for kind, layout in LAYOUTS.items()]))
    for kind, layout in LAYOUTS.items():
        of_kind = lines.where((F.col("table_name") == layout.table) & F.col("line").isNotNull())
        tsv.write_dump_files(of_kind.select("line"), kind, f"{folder}/{kind}")
    log.info("dump files are in %s; %d rows can't be written as lines", folder, lines.where("line is null").count())
    return lines


def title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    loader = DumpLoader(_dump(spark, data_dir), ["title.basics"])
    loader.report_rejected()
    return dumps.title_changes(_t(spark, data_dir, "title_basics"), loader.load("title.basics"))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    loader = DumpLoader(_dump(spark, data_dir), ["title.ratings"])
    loader.report_rejected()
    return dumps.rating_history(loader.load("title.ratings"))


# --- catalogue questions ----------------------------------------------------------


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.explode_genres_rows(_t(spark, data_dir, "title_basics"))


def explode_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.explode_credits_rows(_t(spark, data_dir, "title_crew"))


def titles_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.titles_with_ratings(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_ratings"))


def credits_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.credits_with_names(_t(spark, data_dir, "title_crew"), _t(spark, data_dir, "name_basics"))


def crew_of_recent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.crew_of_recent_movies(_t(spark, data_dir, "title_crew"), _t(spark, data_dir, "title_basics"))


def runtime_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.runtime_stats_by_type(_t(spark, data_dir, "title_basics"))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.genre_rating_stats(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_ratings"))


def vote_weighted_genre_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.vote_weighted_genre_rating(_t(spark, data_dir, "title_basics"),
                                                _t(spark, data_dir, "title_ratings"))


def decade_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.decade_genre_counts(_t(spark, data_dir, "title_basics"))


def year_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.year_type_counts(_t(spark, data_dir, "title_basics"))


def top_title_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.top_title_per_genre(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_ratings"))


def top_voted_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.top_voted_movies_per_year(_t(spark, data_dir, "title_basics"),
                                               _t(spark, data_dir, "title_ratings"))


def titles_by_year_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.titles_by_year_sorted(_t(spark, data_dir, "title_basics"))


def distinct_titles_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.distinct_titles_per_person(_t(spark, data_dir, "title_crew"))


def people_with_min_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.people_with_min_titles(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_crew"),
                                            _t(spark, data_dir, "name_basics"))


def person_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.person_career_span(_t(spark, data_dir, "title_crew"), _t(spark, data_dir, "title_basics"),
                                        _t(spark, data_dir, "name_basics"))


def director_writer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.director_writer_pairs(_t(spark, data_dir, "title_crew"))


def director_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.director_movie_ratings(_t(spark, data_dir, "title_crew"), _t(spark, data_dir, "title_basics"),
                                            _t(spark, data_dir, "title_ratings"))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.genre_pairs(_t(spark, data_dir, "title_basics"))


def distinct_title_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.distinct_title_basics(_t(spark, data_dir, "title_basics"))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.dangling_references(_t(spark, data_dir, "title_crew"), _t(spark, data_dir, "title_ratings"),
                                         _t(spark, data_dir, "title_basics"), _t(spark, data_dir, "name_basics"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.duplicate_keys(read_catalogue(spark, data_dir))


def genre_runtime_stats_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.genre_runtime_stats_by_decade(_t(spark, data_dir, "title_basics"))


def rated_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.rated_share_by_type(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_ratings"))


def title_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.title_details(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_ratings"),
                                _t(spark, data_dir, "title_crew"), _t(spark, data_dir, "name_basics"))


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.duplicate_movies(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_crew"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.similar_movies(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_crew"))


def misspelt_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.misspelt_people(_t(spark, data_dir, "name_basics"), _t(spark, data_dir, "title_crew"))


def title_search(spark: SparkSession, data_dir: str, searches: Iterable[str] = search.SEARCHES) -> DataFrame:
    """Search the stored index of the title table, building it first if the table has none yet."""
    wide = _spread(spark, data_dir, "title_basics")
    basics = _t(wide, data_dir, "title_basics")
    root = derived_table_path(spark, "title_index", table_path(data_dir, "title_basics"))
    index = versioned.read_current(wide, root, search.TITLE_INDEX)
    if index is None:
        versioned.commit_version(wide, search.title_index(basics), root)
        index = versioned.read_current(wide, root, search.TITLE_INDEX)
    return Scratch(spark, "title-search").write(search.title_search(index, basics, _t(wide, data_dir, "title_ratings"), searches))


def catalogue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.catalogue_cube(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_ratings"))


# --- graph, estimates, models -----------------------------------------------------


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return Scratch(spark, "collaboration").write(graphs.collaboration_components(
        _t(_spread(spark, data_dir, "title_crew"), data_dir, "title_crew")))


def degrees_from_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.degrees_from_person(_t(spark, data_dir, "title_crew"))


def collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.collaboration_rank(_t(spark, data_dir, "title_crew"))


def crew_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.crew_communities(_t(spark, data_dir, "title_crew"))


def frequent_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.frequent_crews(_t(spark, data_dir, "title_crew"))


def crew_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.crew_triangles(_t(spark, data_dir, "title_crew"))


def approx_people_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_people_per_decade(_t(spark, data_dir, "title_crew"), _t(spark, data_dir, "title_basics"))


def approx_median_runtime_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_median_runtime_by_genre(_t(spark, data_dir, "title_basics"))


def approx_top_credited_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_credited_people(_t(spark, data_dir, "title_crew"))


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rating_regression(_t(spark, data_dir, "title_basics"), _t(spark, data_dir, "title_ratings"))


# --- batch report -----------------------------------------------------------------


def catalogue_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.catalogue_batch_report(_dump(spark, data_dir))
