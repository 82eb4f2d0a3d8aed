"""Cheap estimates at any scale: distinct people per decade, median runtimes and the
most credited people. Each runs as one partially aggregated pass over the credits
or titles; sketches merge across partitions, so no group is gathered whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import decade_start
from marquee.operators.explode import explode_credits
from marquee.operators.sketches import approx_distinct, approx_median
from marquee.sources.loaders import materialize


def approx_people_per_decade(crew: DataFrame, basics: DataFrame) -> DataFrame:
    """Estimated distinct people credited on titles of each start decade (within 5%)."""
    decades = (basics.where(F.col("startYear").isNotNull())
               .select("tconst", decade_start("startYear").alias("decade")).distinct())
    credits = explode_credits(crew.select("tconst", "directors", "writers"))
    dated = credits.join(decades, "tconst")
    return dated.groupBy("decade").agg(approx_distinct("nconst").cast("double").alias("people_estimate"))


def approx_median_runtime_by_genre(basics: DataFrame) -> DataFrame:
    """Exact contribution count and an approximate median runtime per genre."""
    rows = basics.where(F.col("runtimeMinutes").isNotNull() & F.col("genres").isNotNull())
    g = rows.select(F.explode("genres").alias("genre"), "runtimeMinutes")
    return g.groupBy("genre").agg(F.count(F.lit(1)).alias("n"),
                                  approx_median("runtimeMinutes").cast("int").alias("median_runtime"))


def approx_top_credited_people(crew: DataFrame, share: float = 0.0075) -> DataFrame:
    """People holding at least ``share`` of all credits, with their credit counts.

    Counts are exact (partially aggregated per person), so any share between the
    0.5% floor and the 1% guarantee separates heavy from light people with no error.
    The per-person counts are written once; the total is summed from them.
    """
    credits = explode_credits(crew.select("tconst", "directors", "writers"))
    counts = materialize(credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("credits_estimate")))
    total = counts.agg(F.sum("credits_estimate")).first()[0] or 0
    return counts.where(F.col("nconst").isNotNull() & (F.col("credits_estimate") >= F.lit(share * total)))
