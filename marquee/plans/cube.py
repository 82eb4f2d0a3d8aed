"""Title counts and means along three dimensions at once, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import decade_start


def _totals(titles: DataFrame, *dimensions: str, always: list[str]) -> DataFrame:
    """Counts and means by type, decade, both and neither, always along with the other dimensions."""
    sets = [[*always, *some] for some in ([], ["titleType"], ["decade"], ["titleType", "decade"])]
    flags = [(F.grouping(d) == 0).alias(f"has_{d}") for d in dimensions]
    return titles.groupingSets(sets, *dimensions).agg(
        *flags, F.count(F.lit(1)).alias("titles"), F.avg("runtimeMinutes").alias("mean_runtime"),
        F.count("averageRating").alias("rated_titles"), F.avg(F.col("averageRating").cast("double")).alias("mean_rating"))


def catalogue_cube(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles by type, decade and genre, by any two or one of these, and all together.

    ``by_type, by_decade`` and ``by_genre`` tell a subtotal from titles whose value is null. A title
    has one row per distinct genre where genres count, and one otherwise, so no subtotal counts it
    twice. Its rating is the one with the most votes. Partial sums leave each task as one row
    per combination, so a genre of a third of all titles is no burden.
    """
    best = (ratings.groupBy("tconst").agg(F.max(F.struct("numVotes", "averageRating")).alias("best"))
            .select("tconst", "best.averageRating"))
    titles = (basics.select("tconst", "titleType", decade_start("startYear").alias("decade"), "runtimeMinutes", "genres")
              .dropDuplicates(["tconst"]).join(best, "tconst", "left"))
    by_genre = titles.withColumn("genre", F.explode_outer(F.array_distinct("genres")))
    columns = ["titleType", "decade", "genre", "titles", "mean_runtime", "rated_titles", "mean_rating"]
    genres = _totals(by_genre, "titleType", "decade", "genre", always=["genre"])
    others = (_totals(titles, "titleType", "decade", always=[])
              .withColumn("genre", F.lit(None).cast("string")).withColumn("has_genre", F.lit(False)))
    return genres.unionByName(others).select(
        F.col("has_titleType").alias("by_type"), F.col("has_decade").alias("by_decade"), F.col("has_genre").alias("by_genre"), *columns)


CATALOGUE_CUBE_SQL = """
WITH best AS (
  SELECT tconst, averageRating FROM title_ratings
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) = 1
), titles AS (
  SELECT tconst, any_value(titleType) AS titleType, any_value(startYear) // 10 * 10 AS decade,
         any_value(runtimeMinutes) AS runtime, any_value(genres) AS genres
  FROM title_basics GROUP BY tconst
), sides AS (
  SELECT *, true AS by_genre, unnest(CASE WHEN len(genres) > 0 THEN list_distinct(genres) ELSE [NULL] END) AS genre FROM titles
  UNION ALL SELECT *, false, NULL FROM titles
)
SELECT grouping(titleType) = 0 AS by_type, grouping(decade) = 0 AS by_decade, by_genre, titleType, decade, genre,
       count(*) AS titles, avg(runtime) AS mean_runtime, count(averageRating) AS rated_titles, avg(averageRating::DOUBLE) AS mean_rating
FROM sides LEFT JOIN best USING (tconst)
GROUP BY GROUPING SETS ((by_genre, genre), (by_genre, genre, titleType), (by_genre, genre, decade), (by_genre, genre, titleType, decade))
"""
