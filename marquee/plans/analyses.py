"""The catalogue's four core analyses and the table profile.

Each analysis takes typed DataFrames and the question's constants as keyword
parameters, and returns a lazy plan. The SQL constants state the same questions in
DuckDB's dialect over tables registered under their names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import decade_index, or_empty, render_line
from marquee.operators.aggregates import (
    best_per_group,
    count_distinct_per_group,
    group_stats,
    having_at_least,
)
from marquee.operators.explode import explode_credits, explode_genres
from marquee.operators.filters import filter_present, filter_ratings, filter_titles
from marquee.operators.joins import join_people, join_ratings, semi_join


def genre_runtime_stats(basics: DataFrame) -> DataFrame:
    """Mean, shortest and longest runtime per genre over titles of every type.

    A genre listed twice on a title counts twice; the mean is a 32-bit float
    quotient of the exact sum and the count. Sorted by genre.
    """
    rows = filter_present(basics.select("runtimeMinutes", "genres"), "runtimeMinutes", "genres")
    per_genre = explode_genres(rows, "runtimeMinutes")
    return group_stats(per_genre, "genre", "runtimeMinutes", "runtime").orderBy("genre")


GENRE_RUNTIME_STATS_SQL = """
SELECT genre,
  CAST(CAST(sum(runtimeMinutes) AS FLOAT) / CAST(count(*) AS FLOAT) AS FLOAT) AS avg_runtime,
  min(runtimeMinutes) AS min_runtime, max(runtimeMinutes) AS max_runtime
FROM (SELECT unnest(genres) AS genre, runtimeMinutes FROM title_basics
      WHERE runtimeMinutes IS NOT NULL AND genres IS NOT NULL)
GROUP BY genre ORDER BY genre
"""


def _titles(basics: DataFrame, title_type: str, years: tuple[int, int]) -> DataFrame:
    return filter_titles(basics.select("tconst", "titleType", "primaryTitle", "startYear", "genres"),
                         title_type, years)


def acclaimed_movies(basics: DataFrame, ratings: DataFrame, *, title_type: str = "movie",
                     years: tuple[int, int] = (1990, 2018), min_rating: float = 7.5,
                     min_votes: int = 500_000) -> DataFrame:
    """Titles of movies in a year range with a high rating and many votes.

    Every title row pairs with every qualifying rating row of its tconst, so equal
    titles and repeated keys all stay. A null title becomes ''. Unordered.
    """
    titles = _titles(basics, title_type, years).select("tconst", "primaryTitle")
    good = filter_ratings(ratings.select("tconst", "averageRating", "numVotes"), min_rating, min_votes)
    return join_ratings(titles, good.select("tconst")).select(or_empty("primaryTitle").alias("title"))


ACCLAIMED_MOVIES_SQL = """
SELECT coalesce(b.primaryTitle, '') AS title
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
WHERE b.titleType = 'movie' AND b.startYear BETWEEN 1990 AND 2018
  AND r.averageRating >= CAST(7.5 AS FLOAT) AND r.numVotes >= 500000
"""


def acclaimed_movies_distinct(basics: DataFrame, ratings: DataFrame, *, title_type: str = "movie",
                              years: tuple[int, int] = (1990, 2018), min_rating: float = 7.5,
                              min_votes: int = 500_000) -> DataFrame:
    """As ``acclaimed_movies`` but each title row once, however many ratings qualify."""
    titles = _titles(basics, title_type, years).select("tconst", "primaryTitle")
    good = filter_ratings(ratings.select("tconst", "averageRating", "numVotes"), min_rating, min_votes)
    return semi_join(titles, good.select("tconst"), "tconst").select(or_empty("primaryTitle").alias("title"))


ACCLAIMED_MOVIES_DISTINCT_SQL = """
SELECT coalesce(b.primaryTitle, '') AS title
FROM title_basics b
WHERE b.titleType = 'movie' AND b.startYear BETWEEN 1990 AND 2018
  AND EXISTS (SELECT 1 FROM title_ratings r WHERE r.tconst = b.tconst
              AND r.averageRating >= CAST(7.5 AS FLOAT) AND r.numVotes >= 500000)
"""


def top_movie_candidates(titles_with_rating: DataFrame, base_year: int) -> DataFrame:
    """(decade, genre, title, averageRating) for each genre item of each rated title."""
    return titles_with_rating.select(
        decade_index("startYear", base_year).alias("decade"),
        F.explode("genres").alias("genre"),
        or_empty("primaryTitle").alias("title"),
        "averageRating")


def best_by_decade_genre(candidates: DataFrame) -> DataFrame:
    """Highest rating per (decade, genre), ties to the smallest title; sorted."""
    best = best_per_group(candidates, ["decade", "genre"], "averageRating", "title")
    return best.select("decade", "genre", "title").orderBy("decade", "genre")


def top_movie_by_decade_genre(basics: DataFrame, ratings: DataFrame, *, title_type: str = "movie",
                              years: tuple[int, int] = (1900, 1999),
                              base_year: int = 1900) -> DataFrame:
    """The best-rated movie of each decade and genre, ties to the smallest title.

    Unrated titles drop; there is no vote minimum. The decade is an index counted
    from base_year. Sorted by decade, then genre.
    """
    titles = _titles(basics, title_type, years)
    rated = join_ratings(titles, ratings.select("tconst", "averageRating"))
    return best_by_decade_genre(top_movie_candidates(rated, base_year))


TOP_MOVIE_BY_DECADE_GENRE_SQL = """
SELECT decade, genre, title
FROM (SELECT CAST((b.startYear - 1900) // 10 AS INT) AS decade, unnest(b.genres) AS genre,
        coalesce(b.primaryTitle, '') AS title, r.averageRating
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
      WHERE b.titleType = 'movie' AND b.startYear BETWEEN 1900 AND 1999)
QUALIFY row_number() OVER (PARTITION BY decade, genre ORDER BY averageRating DESC, title) = 1
ORDER BY decade, genre
"""


def movie_ids(basics: DataFrame, title_type: str, years: tuple[int, int] | None) -> DataFrame:
    """tconst values of titles of one type within a year range (repeats possible)."""
    return filter_titles(basics.select("tconst", "titleType", "startYear"), title_type, years).select("tconst")


def prolific_crew(basics: DataFrame, names: DataFrame, crew: DataFrame, *, title_type: str = "movie",
                  years: tuple[int, int] = (2010, 2021), min_movies: int = 2) -> DataFrame:
    """Names credited as director or writer on at least min_movies movies, with the count.

    Groups by name: namesakes merge and unnamed people merge under ''. A movie
    counts once per name whatever the roles. Sorted by name.
    """
    movies = movie_ids(basics, title_type, years)
    credits = explode_credits(semi_join(crew.select("tconst", "directors", "writers"), movies, "tconst"))
    named = join_people(credits, names.select("nconst", or_empty("primaryName").alias("name")))
    counts = count_distinct_per_group(named, "name", "tconst", "movie_count")
    counts = counts.select("name", F.col("movie_count").cast("int").alias("movie_count"))
    return having_at_least(counts, "movie_count", min_movies).orderBy("name")


PROLIFIC_CREW_SQL = """
SELECT coalesce(n.primaryName, '') AS name, CAST(count(DISTINCT c.tconst) AS INT) AS movie_count
FROM (SELECT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst
      FROM title_crew) c
JOIN name_basics n ON n.nconst = c.nconst
WHERE c.tconst IN (SELECT tconst FROM title_basics
                   WHERE titleType = 'movie' AND startYear BETWEEN 2010 AND 2021)
GROUP BY 1 HAVING count(DISTINCT c.tconst) >= 2 ORDER BY 1
"""


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row count and first record of one table, rendered as a dump line.

    The first record is the one with the smallest first column, ties broken by the
    smallest rendering; null for an empty table. The smallest key comes from the key
    column alone; the other columns are only read and rendered for the rows that have it.
    """
    key = df.columns[0]
    least = df.agg(F.min(key)).scalar()
    first = df.where(F.col(key) == least).agg(F.min(render_line(df.schema))).scalar()
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count", first.alias("first_row")))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One profile row per table, stacked."""
    out = None
    for name, df in tables.items():
        p = profile_table(name, df)
        out = p if out is None else out.unionByName(p)
    return out


def _render_sql(cols: list[tuple[str, str]]) -> str:
    parts = []
    for c, t in cols:
        if t == "list":
            parts.append(f"coalesce(array_to_string(list_transform({c}, lambda x: coalesce(x, '\\N')), ','), '\\N')")
        else:
            parts.append(f"coalesce(CAST({c} AS VARCHAR), '\\N')")
    return " || chr(9) || ".join(parts)


def _profile_sql(table: str, cols: list[tuple[str, str]]) -> str:
    key = cols[0][0]
    return (f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"(SELECT min({_render_sql(cols)}) FROM {table} WHERE {key} = (SELECT min({key}) FROM {table})) "
            f"AS first_row FROM {table}")


PROFILE_TABLES_SQL = "\nUNION ALL\n".join([
    _profile_sql("title_basics", [("tconst", "s"), ("titleType", "s"), ("primaryTitle", "s"),
                                  ("originalTitle", "s"), ("isAdult", "s"), ("startYear", "s"),
                                  ("endYear", "s"), ("runtimeMinutes", "s"), ("genres", "list")]),
    _profile_sql("title_ratings", [("tconst", "s"), ("averageRating", "s"), ("numVotes", "s")]),
    _profile_sql("title_crew", [("tconst", "s"), ("directors", "list"), ("writers", "list")]),
    _profile_sql("name_basics", [("nconst", "s"), ("primaryName", "s"), ("birthYear", "s"),
                                 ("deathYear", "s"), ("primaryProfession", "list"),
                                 ("knownForTitles", "list")]),
])
