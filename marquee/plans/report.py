"""The batch report: load the four catalogue dumps, profile them and answer the four
core questions in one run.

``catalogue_batch_report`` stacks every result into one (section, item, detail)
table for display. Each dump is parsed once, into a stored table that all results read.
Rejected dump files are listed as a section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans import analyses
from marquee.plans.dumps import DumpAnalyses
from marquee.schemas import LAYOUTS
from marquee.scratch import Scratch


def report_parts(dump_lines: DataFrame) -> dict[str, DataFrame]:
    """Every result of the batch report by name, over one loader."""
    run = DumpAnalyses(dump_lines)
    run.loader.report_rejected()
    scratch = Scratch(dump_lines.sparkSession, "report")
    tables = {LAYOUTS[k].table: scratch.write(run.table(k)) for k in LAYOUTS}
    return {
        "rejected_files": run.loader.rejected_files(),
        "profile": analyses.profile_tables(tables),
        "genre_runtime_stats": analyses.genre_runtime_stats(tables["title_basics"]),
        "acclaimed_movies": analyses.acclaimed_movies(tables["title_basics"], tables["title_ratings"]),
        "top_movie_by_decade_genre": analyses.top_movie_by_decade_genre(tables["title_basics"],
                                                                        tables["title_ratings"]),
        "prolific_crew": analyses.prolific_crew(tables["title_basics"], tables["name_basics"],
                                                tables["title_crew"]),
    }


def _text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("\\N"))


def catalogue_batch_report(dump_lines: DataFrame) -> DataFrame:
    """All report results stacked as ``section, item, detail`` text rows."""
    p = report_parts(dump_lines)
    rows = [
        p["rejected_files"].select(F.lit("rejected_files").alias("section"), F.col("file_name").alias("item"),
                                   F.concat_ws(" ", F.lit("first invalid line"), _text("first_invalid_line_no"))
                                   .alias("detail")),
        p["profile"].select(F.lit("profile").alias("section"), F.col("table_name").alias("item"),
                            F.concat_ws("\t", _text("row_count"), _text("first_row")).alias("detail")),
        p["genre_runtime_stats"].select(F.lit("genre_runtime_stats").alias("section"), F.col("genre").alias("item"),
                                        F.concat_ws("\t", _text("avg_runtime"), _text("min_runtime"),
                                                    _text("max_runtime")).alias("detail")),
        p["acclaimed_movies"].select(F.lit("acclaimed_movies").alias("section"), F.col("title").alias("item"),
                                     F.lit("").alias("detail")),
        p["top_movie_by_decade_genre"].select(F.lit("top_movie_by_decade_genre").alias("section"),
                                              F.concat_ws("\t", _text("decade"), _text("genre")).alias("item"),
                                              F.col("title").alias("detail")),
        p["prolific_crew"].select(F.lit("prolific_crew").alias("section"), F.col("name").alias("item"),
                                  _text("movie_count").alias("detail")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
