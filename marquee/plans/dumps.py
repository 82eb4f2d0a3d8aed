"""Questions answered straight from dump files, and merges of dumped records.

Dumped records are ordered by the number in their file name, then by line; the
last record of a key is its latest. "Latest per key" is one partially aggregated
``max`` over a struct led by that order, never a window over a whole key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import file_number
from marquee.operators.aggregates import last_per_key
from marquee.plans import analyses
from marquee.schemas import TITLE_BASICS
from marquee.sources.dump import dump_file_status
from marquee.sources.loaders import DumpLoader

KINDS = ("title.basics", "title.ratings", "title.crew", "name.basics")


def latest_ratings(rating_rows: DataFrame) -> DataFrame:
    """The last rating record of each tconst: ``tconst, averageRating, numVotes, file_name, line_no``.

    ``rating_rows`` are typed rows of accepted ratings files with their file position.
    """
    ordered = rating_rows.select("tconst", file_number("file_name").alias("file_seq"), "line_no",
                                 "averageRating", "numVotes", "file_name")
    last = last_per_key(ordered, "tconst", ["file_seq", "line_no"])
    return last.select("tconst", "averageRating", "numVotes", "file_name", "line_no")


def latest_records(rows: DataFrame, key: str) -> DataFrame:
    """The last dumped record of each key, all columns kept."""
    ordered = rows.withColumn("file_seq", file_number("file_name"))
    last = last_per_key(ordered, key, ["file_seq", "line_no"])
    return last.select(*rows.columns)


def titles_with_latest_rating(basics: DataFrame, latest: DataFrame) -> DataFrame:
    """Each title row paired with the one latest rating of its tconst; unmatched rows drop."""
    return (basics.select("tconst", "titleType", "primaryTitle", "startYear")
            .join(latest.select("tconst", "averageRating", "numVotes"), "tconst"))


def top_movie_by_decade_genre_latest(basics: DataFrame, latest: DataFrame, *, title_type: str = "movie",
                                     years: tuple[int, int] = (1900, 1999),
                                     base_year: int = 1900) -> DataFrame:
    """Best movie per decade and genre, each title judged by its latest rating only."""
    return analyses.top_movie_by_decade_genre(basics, latest.select("tconst", "averageRating"),
                                              title_type=title_type, years=years, base_year=base_year)


def replace_records(stored: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """The stored table with all rows of each key in ``latest`` replaced by that key's one record there."""
    untouched = stored.join(latest.select(key), key, "left_anti")
    return untouched.select(*stored.columns).unionByName(latest.select(*stored.columns))


def count_replaced(stored: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """What ``replace_records`` does to a table, as one row of counts.

    ``stored_count`` and ``row_count`` are its rows before and after; ``added_keys``,
    ``changed_keys`` and ``unchanged_keys`` split the keys of ``latest``. A key is changed
    when any of its stored rows differs from its new record. Both sides meet in one partial
    aggregation, so a key with very many rows costs one row per map task.
    """
    record = F.struct(*stored.columns)
    rows = (stored.select(key, record.alias("old"), F.lit(None).cast(stored.select(record).schema[0].dataType).alias("new"))
            .union(latest.select(key, F.lit(None), record)))
    keys = rows.groupBy(key).agg(F.count("old").alias("n"), F.min("old").alias("least"), F.max("old").alias("most"),
                                 F.max("new").alias("new"))
    dumped, known = F.col("new").isNotNull(), F.col("n") > 0
    same = F.col("least").eqNullSafe(F.col("new")) & F.col("most").eqNullSafe(F.col("new"))
    return keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("stored_count"),
                    F.coalesce(F.sum(F.when(dumped, 1).otherwise(F.col("n"))), F.lit(0)).alias("row_count"),
                    F.count_if(dumped & ~known).alias("added_keys"), F.count_if(dumped & known & ~same).alias("changed_keys"),
                    F.count_if(dumped & known & same).alias("unchanged_keys"))


#: On the result of ``count_replaced``: whether the table differs afterwards.
REPLACES_ANY = "added_keys + changed_keys > 0 or row_count <> stored_count"


def refresh_tables(stored: dict[str, DataFrame], latest: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bring typed tables up to date: the refreshed tables, and the counts of each one's changes.

    ``latest`` holds one record per key, the first column, for every table of ``stored``.
    """
    keys = {name: df.columns[0] for name, df in stored.items()}
    counts = [count_replaced(df, latest[name], keys[name]).select(F.lit(name).alias("table_name"), "*")
              for name, df in stored.items()]
    return ({name: replace_records(df, latest[name], keys[name]) for name, df in stored.items()},
            reduce(DataFrame.union, counts))


def merge_title_basics(basics: DataFrame, dumped_rows: DataFrame) -> DataFrame:
    """Refresh titles from dumped records: the latest record of a tconst replaces all
    its rows; titles without a dumped record stay as they are, repeats included."""
    return replace_records(basics.select(*TITLE_BASICS.fieldNames()), latest_records(dumped_rows, "tconst"), "tconst")


def title_changes(basics: DataFrame, dumped_rows: DataFrame) -> DataFrame:
    """What the latest dumped record of each title changes in the stored table.

    One row per title and differing column with both values as text; ``is_new`` marks
    titles that the table lacks. Values are compared with their types, so an empty list
    differs from null and from a list of one empty item. After ``merge_title_basics``
    there is no change left.
    """
    cols = [f.name for f in TITLE_BASICS.fields if f.name != "tconst"]
    old = (basics.dropDuplicates(["tconst"])
           .select("tconst", F.lit(True).alias("stored"), *[F.col(c).alias(f"old_{c}") for c in cols]))
    both = latest_records(dumped_rows, "tconst").join(old, "tconst", "left")

    def text(c: str) -> Column:
        return F.array_join(c, ",") if c.endswith("genres") else F.col(c).cast("string")

    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), text(f"old_{c}").alias("old_value"),
                                 text(c).alias("new_value"), (~F.col(c).eqNullSafe(F.col(f"old_{c}"))).alias("differs"))
                        for c in cols])
    return (both.select("tconst", F.col("stored").isNull().alias("is_new"), F.inline(changes)).where("differs")
            .select("tconst", "column_name", "old_value", "new_value", "is_new"))


def rating_history(rating_rows: DataFrame) -> DataFrame:
    """Each title's ratings over the dumps, as periods in which they stayed the same.

    A dump that lacks the title neither ends nor splits a period. The last period has a
    null ``until_dump``. Each title is first reduced to one record per dump, so a window
    holds at most as many rows as there are dumps.
    """
    per_dump = last_per_key(
        rating_rows.select(F.struct("tconst", file_number("file_name").cast("int").alias("dump")).alias("key"),
                           "line_no", "averageRating", "numVotes"), "key", ["line_no"])
    records = per_dump.select("key.tconst", F.col("key.dump").alias("from_dump"),
                              F.struct("averageRating", "numVotes").alias("rating"))
    in_order = Window.partitionBy("tconst").orderBy("from_dump")
    starts = (records.withColumn("before", F.lag("rating").over(in_order))
              .where(~F.col("rating").eqNullSafe(F.col("before"))))
    return starts.select("tconst", "from_dump", F.lead("from_dump").over(in_order).alias("until_dump"),
                         "rating.averageRating", "rating.numVotes")


def profile_dump_files(dump_lines: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Per dump kind with files: accepted files, their line count, and the first line
    of the accepted file with the smallest number (null when none is accepted)."""
    if status is None:
        status = dump_file_status(dump_lines)
    acc = F.col("accepted")
    per_kind = (status.where(F.col("kind").isin(*KINDS))
                .groupBy("kind")
                .agg(F.count(F.when(acc, F.lit(1))).alias("accepted_files"),
                     F.coalesce(F.sum(F.when(acc, F.col("line_count"))), F.lit(0)).cast("long").alias("row_count"),
                     F.min(F.when(acc, F.struct(file_number("file_name").alias("n"),
                                                F.col("file_name").alias("f")))).alias("_first")))
    heads = dump_lines.where(F.col("line_no") == 1).select(F.col("file_name").alias("_f"), F.col("line").alias("first_line"))
    return (per_kind.join(heads, per_kind["_first.f"] == heads["_f"], "left")
            .select("kind", "accepted_files", "row_count", "first_line"))


class DumpAnalyses:
    """The core analyses over the typed tables loaded from dump lines."""

    def __init__(self, dump_lines: DataFrame, kinds: list[str] | None = None):
        self.loader = DumpLoader(dump_lines, kinds)

    def table(self, kind: str) -> DataFrame:
        return self.loader.table(kind)

    def genre_runtime_stats(self) -> DataFrame:
        self.loader.report_rejected()
        return analyses.genre_runtime_stats(self.table("title.basics"))

    def acclaimed_movies(self, **params) -> DataFrame:
        self.loader.report_rejected()
        return analyses.acclaimed_movies(self.table("title.basics"), self.table("title.ratings"), **params)

    def top_movie_by_decade_genre(self, **params) -> DataFrame:
        self.loader.report_rejected()
        return analyses.top_movie_by_decade_genre(self.table("title.basics"), self.table("title.ratings"),
                                                  **params)

    def prolific_crew(self, **params) -> DataFrame:
        self.loader.report_rejected()
        return analyses.prolific_crew(self.table("title.basics"), self.table("name.basics"),
                                      self.table("title.crew"), **params)

    def latest_ratings(self) -> DataFrame:
        return latest_ratings(self.loader.load("title.ratings"))
