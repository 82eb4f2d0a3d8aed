"""Further questions over the typed catalogue: unnesting steps, joins, per-group
statistics, rankings and data-quality reports.

Every plan aggregates partially before it shuffles. Where a count of distinct
values meets other aggregates, the plan first reduces to one row per (group,
value) and then counts, instead of letting Spark expand rows once per distinct
aggregate. Each SQL constant states the same question in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import decade_start, mean32, or_empty
from marquee.operators.aggregates import best_per_group, group_stats, having_at_least
from marquee.operators.explode import explode_credits, explode_genres, explode_roles
from marquee.operators.filters import filter_titles
from marquee.operators.joins import anti_join, join_people, join_ratings, semi_join
from marquee.operators.topk import top_k_per_group
from marquee.plans.analyses import movie_ids

# --- unnesting and joining --------------------------------------------------------


def explode_genres_rows(basics: DataFrame) -> DataFrame:
    """One row per genre item of each title row: ``tconst, genre, runtimeMinutes, startYear``."""
    return basics.select("tconst", F.explode("genres").alias("genre"), "runtimeMinutes", "startYear")


EXPLODE_GENRES_SQL = """
SELECT tconst, unnest(genres) AS genre, runtimeMinutes, startYear FROM title_basics
"""


def explode_credits_rows(crew: DataFrame) -> DataFrame:
    """One row per distinct person credited on each crew row: ``tconst, nconst``."""
    return explode_credits(crew.select("tconst", "directors", "writers"))


EXPLODE_CREDITS_SQL = """
SELECT tconst, unnest(list_distinct(list_concat(coalesce(directors, []), coalesce(writers, [])))) AS nconst
FROM title_crew
"""


def titles_with_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every title row paired with every rating row of the same tconst."""
    return join_ratings(basics.select("tconst", "titleType", "primaryTitle", "startYear", "genres"),
                        ratings.select("tconst", "averageRating", "numVotes"))


TITLES_WITH_RATINGS_SQL = """
SELECT b.tconst, b.titleType, b.primaryTitle, b.startYear, b.genres, r.averageRating, r.numVotes
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
"""


def credits_with_names(crew: DataFrame, names: DataFrame) -> DataFrame:
    """Credits joined to the credited person's name (null name as ''); unknown ids drop."""
    return (join_people(explode_credits_rows(crew),
                        names.select("nconst", or_empty("primaryName").alias("name")))
            .select("tconst", "nconst", "name"))


CREDITS_WITH_NAMES_SQL = """
SELECT c.tconst, c.nconst, coalesce(n.primaryName, '') AS name
FROM (""" + EXPLODE_CREDITS_SQL + """) c JOIN name_basics n ON c.nconst = n.nconst
"""


def crew_of_recent_movies(crew: DataFrame, basics: DataFrame, *, title_type: str = "movie",
                          years: tuple[int, int] = (2010, 2021)) -> DataFrame:
    """Crew rows of movies in a year range, each crew row as often as it is stored."""
    return semi_join(crew.select("tconst", "directors", "writers"), movie_ids(basics, title_type, years), "tconst")


CREW_OF_RECENT_MOVIES_SQL = """
SELECT c.tconst, c.directors, c.writers FROM title_crew c
WHERE c.tconst IN (SELECT tconst FROM title_basics
                   WHERE titleType = 'movie' AND startYear BETWEEN 2010 AND 2021)
"""

# --- per-group statistics ---------------------------------------------------------


def runtime_stats_by_type(basics: DataFrame) -> DataFrame:
    """Runtime mean (32-bit float), extremes and row count per title type, null its own group."""
    rows = basics.select("titleType", "runtimeMinutes").where(F.col("runtimeMinutes").isNotNull())
    stats = group_stats(rows, "titleType", "runtimeMinutes", "runtime", count_alias="title_count")
    return stats.orderBy(F.col("titleType").asc_nulls_first())


RUNTIME_STATS_BY_TYPE_SQL = """
SELECT titleType,
  CAST(CAST(sum(runtimeMinutes) AS FLOAT) / CAST(count(*) AS FLOAT) AS FLOAT) AS avg_runtime,
  min(runtimeMinutes) AS min_runtime, max(runtimeMinutes) AS max_runtime, count(*) AS title_count
FROM title_basics WHERE runtimeMinutes IS NOT NULL
GROUP BY titleType ORDER BY titleType NULLS FIRST
"""


def genre_rating_stats(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre over title-rating pairs: pair count, mean (double), extremes, total votes."""
    pairs = titles_with_ratings(basics, ratings)
    g = pairs.select(F.explode("genres").alias("genre"), "averageRating", "numVotes")
    return (g.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.col("averageRating").cast("double")).alias("avg_rating"),
                 F.min("averageRating").alias("min_rating"), F.max("averageRating").alias("max_rating"),
                 F.sum(F.col("numVotes").cast("long")).alias("total_votes"))
            .orderBy("genre"))


GENRE_RATING_STATS_SQL = """
SELECT genre, count(*) AS pairs, avg(CAST(averageRating AS DOUBLE)) AS avg_rating,
  min(averageRating) AS min_rating, max(averageRating) AS max_rating,
  CAST(sum(numVotes) AS BIGINT) AS total_votes
FROM (SELECT unnest(b.genres) AS genre, r.averageRating, r.numVotes
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst)
GROUP BY genre ORDER BY genre
"""


def vote_weighted_genre_rating(basics: DataFrame, ratings: DataFrame, *,
                               title_type: str = "movie") -> DataFrame:
    """Vote-weighted mean rating per genre over movie-rating pairs (null when no votes)."""
    pairs = titles_with_ratings(basics.where(F.col("titleType") == F.lit(title_type)), ratings)
    g = pairs.select("tconst", F.explode("genres").alias("genre"),
                     (F.col("averageRating").cast("double") * F.col("numVotes").cast("double")).alias("w"),
                     F.col("numVotes").cast("long").alias("v"))
    # One row per (genre, title) first, so the distinct-title count needs no row expansion.
    per_title = g.groupBy("genre", "tconst").agg(F.sum("w").alias("w"), F.sum("v").alias("v"))
    agg = per_title.groupBy("genre").agg(F.sum("w").alias("w"), F.sum("v").alias("votes"),
                                         F.count(F.lit(1)).alias("movies"))
    return agg.select("genre",
                      F.when(F.col("votes") != 0, F.col("w") / F.col("votes").cast("double")).alias("weighted_rating"),
                      "votes", "movies")


VOTE_WEIGHTED_GENRE_RATING_SQL = """
SELECT genre,
  CASE WHEN sum(numVotes) <> 0 THEN sum(CAST(averageRating AS DOUBLE) * numVotes) / sum(numVotes) END
    AS weighted_rating,
  CAST(sum(numVotes) AS BIGINT) AS votes, count(DISTINCT tconst) AS movies
FROM (SELECT b.tconst, unnest(b.genres) AS genre, r.averageRating, r.numVotes
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst WHERE b.titleType = 'movie')
GROUP BY genre
"""


def decade_genre_counts(basics: DataFrame, *, title_type: str = "movie") -> DataFrame:
    """Movies per (decade, genre); a null or empty genre list counts under genre null."""
    movies = filter_titles(basics.select("tconst", "titleType", "startYear", "genres"), title_type, None)
    items = F.when(F.size("genres") > 0, F.array_distinct("genres")).otherwise(
        F.array(F.lit(None).cast("string")))
    g = movies.select("tconst", decade_start("startYear").alias("decade"), F.explode(items).alias("genre"))
    per_title = g.groupBy("decade", "genre", "tconst").agg(F.count(F.lit(1)).alias("n"))
    return per_title.groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("movies"),
                                                     F.sum("n").alias("rows"))


DECADE_GENRE_COUNTS_SQL = """
SELECT decade, genre, count(DISTINCT tconst) AS movies, count(*) AS rows
FROM (SELECT tconst, CAST(floor(startYear / 10) * 10 AS INT) AS decade,
        unnest(CASE WHEN len(genres) > 0 THEN list_distinct(genres) ELSE [NULL::VARCHAR] END) AS genre
      FROM title_basics WHERE titleType = 'movie' AND startYear IS NOT NULL)
GROUP BY decade, genre
"""


def year_type_counts(basics: DataFrame) -> DataFrame:
    """Distinct titles and distinct adult titles per (startYear, titleType)."""
    per_title = (basics.groupBy("startYear", "titleType", "tconst")
                 .agg(F.max((F.col("isAdult") == 1).cast("int")).alias("adult")))
    return per_title.groupBy("startYear", "titleType").agg(
        F.count(F.lit(1)).alias("titles"), F.coalesce(F.sum("adult"), F.lit(0)).cast("long").alias("adult_titles"))


YEAR_TYPE_COUNTS_SQL = """
SELECT startYear, titleType, count(DISTINCT tconst) AS titles,
  count(DISTINCT tconst) FILTER (WHERE isAdult = 1) AS adult_titles
FROM title_basics GROUP BY startYear, titleType
"""

# --- rankings ---------------------------------------------------------------------


def top_title_per_genre(basics: DataFrame, ratings: DataFrame, *, min_votes: int = 0) -> DataFrame:
    """Best-rated title of each genre over all rated titles; ties to title, then tconst."""
    pairs = titles_with_ratings(basics, ratings).where(F.col("numVotes") >= F.lit(int(min_votes)))
    cand = pairs.select(F.explode("genres").alias("genre"), or_empty("primaryTitle").alias("title"),
                        "tconst", "averageRating")
    best = best_per_group(cand, ["genre"], "averageRating", "title", "tconst")
    return best.select("genre", "title", "tconst", "averageRating").orderBy("genre")


TOP_TITLE_PER_GENRE_SQL = """
SELECT genre, title, tconst, averageRating
FROM (SELECT unnest(b.genres) AS genre, coalesce(b.primaryTitle, '') AS title, b.tconst, r.averageRating
      FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst WHERE r.numVotes >= 0)
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY averageRating DESC, title, tconst) = 1
ORDER BY genre
"""


def top_voted_movies_per_year(basics: DataFrame, ratings: DataFrame, *, k: int = 10,
                              title_type: str = "movie") -> DataFrame:
    """The k most voted movies of each start year, ranked by votes then tconst."""
    movies = (filter_titles(basics.select("tconst", "titleType", "startYear", "primaryTitle"), title_type, None)
              .select("tconst", "startYear", "primaryTitle").distinct())
    votes = ratings.groupBy("tconst").agg(F.max("numVotes").alias("votes"))
    cand = movies.join(votes, "tconst")
    top = top_k_per_group(cand, ["startYear"], [F.col("votes").desc(), F.col("tconst").asc()], k)
    return top.select("startYear", F.col("rank").cast("int").alias("rank"), "tconst",
                      or_empty("primaryTitle").alias("title"), "votes")


TOP_VOTED_MOVIES_PER_YEAR_SQL = """
SELECT startYear, CAST(rnk AS INT) AS rank, tconst, coalesce(primaryTitle, '') AS title, votes
FROM (SELECT m.startYear, m.tconst, m.primaryTitle, v.votes,
        row_number() OVER (PARTITION BY m.startYear ORDER BY v.votes DESC, m.tconst) AS rnk
      FROM (SELECT DISTINCT tconst, startYear, primaryTitle FROM title_basics
            WHERE titleType = 'movie' AND startYear IS NOT NULL) m
      JOIN (SELECT tconst, max(numVotes) AS votes FROM title_ratings GROUP BY tconst) v
        ON m.tconst = v.tconst)
WHERE rnk <= 10
"""


def titles_by_year_sorted(basics: DataFrame) -> DataFrame:
    """Every title row in a total order: start year (nulls last), then tconst."""
    return (basics.select("tconst", "startYear", "titleType", "primaryTitle")
            .orderBy(F.col("startYear").asc_nulls_last(), F.col("tconst").asc()))


TITLES_BY_YEAR_SORTED_SQL = """
SELECT tconst, startYear, titleType, primaryTitle FROM title_basics
ORDER BY startYear ASC NULLS LAST, tconst ASC
"""

# --- people -----------------------------------------------------------------------


def distinct_titles_per_person(crew: DataFrame) -> DataFrame:
    """Distinct titles per person id, overall and as director and as writer."""
    roles = explode_roles(crew.select("tconst", "directors", "writers"))
    per_title = roles.groupBy("nconst", "tconst").agg(
        F.max((F.col("role") == "director").cast("int")).alias("d"),
        F.max((F.col("role") == "writer").cast("int")).alias("w"))
    return per_title.groupBy("nconst").agg(F.count(F.lit(1)).alias("title_count"),
                                           F.sum("d").cast("long").alias("directed_count"),
                                           F.sum("w").cast("long").alias("written_count"))


DISTINCT_TITLES_PER_PERSON_SQL = """
SELECT nconst, count(DISTINCT tconst) AS title_count,
  count(DISTINCT tconst) FILTER (WHERE role = 'd') AS directed_count,
  count(DISTINCT tconst) FILTER (WHERE role = 'w') AS written_count
FROM (SELECT tconst, unnest(directors) AS nconst, 'd' AS role FROM title_crew
      UNION ALL SELECT tconst, unnest(writers) AS nconst, 'w' AS role FROM title_crew)
GROUP BY nconst
"""


def people_with_min_titles(basics: DataFrame, crew: DataFrame, names: DataFrame, *,
                           title_type: str = "movie", years: tuple[int, int] = (2010, 2021),
                           k: int = 2) -> DataFrame:
    """Person ids credited on at least k distinct movies in a year range, with their name."""
    movies = movie_ids(basics, title_type, years)
    credits = explode_credits(semi_join(crew.select("tconst", "directors", "writers"), movies, "tconst"))
    counts = (credits.select("nconst", "tconst").distinct()
              .groupBy("nconst").agg(F.count(F.lit(1)).cast("int").alias("movie_count")))
    kept = having_at_least(counts, "movie_count", k)
    named = kept.join(names.select("nconst", F.col("primaryName").alias("name")), "nconst", "left")
    return named.select("nconst", "name", "movie_count").orderBy(F.col("movie_count").desc(), "nconst")


PEOPLE_WITH_MIN_TITLES_SQL = """
SELECT c.nconst, n.primaryName AS name, CAST(c.movie_count AS INT) AS movie_count
FROM (SELECT nconst, count(DISTINCT tconst) AS movie_count
      FROM (SELECT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst
            FROM title_crew
            WHERE tconst IN (SELECT tconst FROM title_basics
                             WHERE titleType = 'movie' AND startYear BETWEEN 2010 AND 2021))
      GROUP BY nconst HAVING count(DISTINCT tconst) >= 2) c
LEFT JOIN name_basics n ON c.nconst = n.nconst
ORDER BY movie_count DESC, c.nconst
"""


def _title_years(basics: DataFrame) -> DataFrame:
    return basics.select("tconst", "startYear").where(F.col("startYear").isNotNull()).distinct()


def person_career_span(crew: DataFrame, basics: DataFrame, names: DataFrame) -> DataFrame:
    """First and last start year and distinct dated titles of each known credited person."""
    dated = explode_credits_rows(crew).distinct().join(_title_years(basics), "tconst")
    span = dated.groupBy("nconst", "tconst").agg(F.min("startYear").alias("y0"), F.max("startYear").alias("y1"))
    per_person = span.groupBy("nconst").agg(F.min("y0").alias("first_year"), F.max("y1").alias("last_year"),
                                            F.count(F.lit(1)).alias("titles"))
    return (per_person.join(names.select("nconst", F.col("primaryName").alias("name")), "nconst")
            .select("nconst", "name", "first_year", "last_year", "titles"))


PERSON_CAREER_SPAN_SQL = """
SELECT c.nconst, n.primaryName AS name, min(b.startYear) AS first_year, max(b.startYear) AS last_year,
  count(DISTINCT c.tconst) AS titles
FROM (""" + EXPLODE_CREDITS_SQL + """) c
JOIN title_basics b ON c.tconst = b.tconst AND b.startYear IS NOT NULL
JOIN name_basics n ON c.nconst = n.nconst
GROUP BY c.nconst, n.primaryName
"""


def director_writer_pairs(crew: DataFrame, *, min_shared: int = 2) -> DataFrame:
    """(director, writer) pairs of different ids sharing at least min_shared titles.

    Pairs are formed inside one crew row only: its directors times its writers.
    """
    d = crew.select("tconst", F.explode(F.array_distinct("directors")).alias("director"), "writers")
    pairs = d.select("tconst", "director", F.explode(F.array_distinct("writers")).alias("writer"))
    pairs = pairs.where(F.col("director") != F.col("writer"))
    shared = (pairs.select("director", "writer", "tconst").distinct()
              .groupBy("director", "writer").agg(F.count(F.lit(1)).alias("shared_titles")))
    return having_at_least(shared, "shared_titles", min_shared)


DIRECTOR_WRITER_PAIRS_SQL = """
SELECT director, writer, count(DISTINCT tconst) AS shared_titles
FROM (SELECT tconst, director, unnest(writers) AS writer
      FROM (SELECT tconst, unnest(directors) AS director, writers FROM title_crew))
WHERE director <> writer
GROUP BY director, writer HAVING count(DISTINCT tconst) >= 2
"""


def director_movie_ratings(crew: DataFrame, basics: DataFrame, ratings: DataFrame, *,
                           title_type: str = "movie") -> DataFrame:
    """Per director: rated movies, their mean rating (double) and the best one.

    A movie's rating is that of its most-voted rating row, ties to the higher rating.
    """
    movies = basics.where(F.col("titleType") == F.lit(title_type)).select("tconst")
    rating = (ratings.groupBy("tconst")
              .agg(F.max(F.struct("numVotes", "averageRating")).alias("_r"))
              .select("tconst", F.col("_r.averageRating").alias("rating")))
    rated = semi_join(rating, movies, "tconst")
    directed = crew.select("tconst", F.explode("directors").alias("director")).distinct()
    joined = directed.join(rated, "tconst")
    return (joined.groupBy("director")
            .agg(F.count(F.lit(1)).alias("movies"), F.avg(F.col("rating").cast("double")).alias("avg_rating"),
                 F.min(F.struct((-F.col("rating")).alias("neg"), "tconst")).alias("_best"))
            .select("director", "movies", "avg_rating", F.col("_best.tconst").alias("best_tconst")))


DIRECTOR_MOVIE_RATINGS_SQL = """
WITH rating AS (
  SELECT tconst, arg_max(averageRating, numVotes * 100.0 + averageRating) AS rating
  FROM title_ratings GROUP BY tconst),
rated AS (SELECT * FROM rating WHERE tconst IN (SELECT tconst FROM title_basics WHERE titleType = 'movie')),
directed AS (SELECT DISTINCT unnest(directors) AS director, tconst FROM title_crew)
SELECT d.director, count(*) AS movies, avg(CAST(r.rating AS DOUBLE)) AS avg_rating,
  arg_min(d.tconst, (-r.rating, d.tconst)) AS best_tconst
FROM directed d JOIN rated r ON d.tconst = r.tconst
GROUP BY d.director
"""


def genre_pairs(basics: DataFrame) -> DataFrame:
    """How many titles hold each pair of different non-empty genres (genre_a < genre_b)."""
    g = F.sort_array(F.array_distinct(F.filter("genres", lambda x: x.isNotNull() & (x != F.lit("")))))
    items = basics.select("tconst", g.alias("g"))
    pairs = F.flatten(F.transform(
        "g", lambda x, i: F.transform(F.filter("g", lambda y, j: j > i),
                                      lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")))))
    exploded = items.where(F.size("g") >= 2).select("tconst", F.explode(pairs).alias("p"))
    per_title = exploded.select(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"),
                                "tconst").distinct()
    return per_title.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("titles"))


GENRE_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT tconst, g FROM (SELECT tconst, unnest(genres) AS g FROM title_basics)
           WHERE g IS NOT NULL AND g <> '')
SELECT a.g AS genre_a, b.g AS genre_b, count(DISTINCT a.tconst) AS titles
FROM t a JOIN t b ON a.tconst = b.tconst AND a.g < b.g
GROUP BY 1, 2
"""

# --- data quality -----------------------------------------------------------------


def distinct_title_basics(basics: DataFrame) -> DataFrame:
    """The title table with whole repeated rows removed."""
    return basics.distinct()


DISTINCT_TITLE_BASICS_SQL = "SELECT DISTINCT * FROM title_basics"


def dangling_references(crew: DataFrame, ratings: DataFrame, basics: DataFrame,
                        names: DataFrame) -> DataFrame:
    """Ids pointing to a missing record, with how often each occurs at its source.

    Occurrences are counted per (source, id) first, so a hot id is one row before
    it meets the key table in the anti join.
    """
    to_titles = (crew.select(F.lit("title_crew.tconst").alias("source"), F.col("tconst").alias("id"))
                 .unionByName(ratings.select(F.lit("title_ratings.tconst").alias("source"),
                                             F.col("tconst").alias("id")))
                 .unionByName(names.select(F.lit("name_basics.knownForTitles").alias("source"),
                                           F.explode("knownForTitles").alias("id"))))
    to_people = (crew.select(F.lit("title_crew.directors").alias("source"), F.explode("directors").alias("id"))
                 .unionByName(crew.select(F.lit("title_crew.writers").alias("source"),
                                          F.explode("writers").alias("id"))))

    def missing(refs: DataFrame, keys: DataFrame) -> DataFrame:
        counted = refs.where(F.col("id").isNotNull()).groupBy("source", "id").agg(
            F.count(F.lit(1)).alias("occurrences"))
        return anti_join(counted, keys, "id").select("source", "id", "occurrences")

    title_keys = basics.select(F.col("tconst").alias("id")).distinct()
    person_keys = names.select(F.col("nconst").alias("id")).distinct()
    return missing(to_titles, title_keys).unionByName(missing(to_people, person_keys))


DANGLING_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'title_crew.tconst' AS source, tconst AS id, 't' AS target FROM title_crew
  UNION ALL SELECT 'title_ratings.tconst', tconst, 't' FROM title_ratings
  UNION ALL SELECT 'name_basics.knownForTitles', unnest(knownForTitles), 't' FROM name_basics
  UNION ALL SELECT 'title_crew.directors', unnest(directors), 'p' FROM title_crew
  UNION ALL SELECT 'title_crew.writers', unnest(writers), 'p' FROM title_crew)
SELECT source, id, count(*) AS occurrences FROM refs
WHERE id IS NOT NULL
  AND NOT (target = 't' AND id IN (SELECT tconst FROM title_basics))
  AND NOT (target = 'p' AND id IN (SELECT nconst FROM name_basics))
GROUP BY source, id
"""


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys occurring in more than one row of a table, with their number of different rows.

    Only keys are shuffled to find the repeated ones (partially counted); whole rows
    are grouped only for those keys, a small share of each table.
    """
    out = None
    for name, df in tables.items():
        key = df.columns[0]
        repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))
        rows = semi_join(df, repeated.select(key), key)
        distinct_rows = rows.select(key, F.struct(*df.columns).alias("_row")).distinct()
        per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
        result = (repeated.join(per_key, key)
                  .select(F.lit(name).alias("table_name"), F.col(key).alias("key"), "rows", "distinct_rows"))
        out = result if out is None else out.unionByName(result)
    return out


def _dup_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, {key} AS key, CAST(sum(n) AS BIGINT) AS rows, "
            f"count(*) AS distinct_rows FROM (SELECT {key}, t AS r, count(*) AS n FROM {table} t "
            f"GROUP BY ALL) GROUP BY {key} HAVING sum(n) > 1")


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _dup_sql("title_basics", "tconst"), _dup_sql("title_ratings", "tconst"),
    _dup_sql("title_crew", "tconst"), _dup_sql("name_basics", "nconst")])


def genre_runtime_stats_by_decade(basics: DataFrame) -> DataFrame:
    """Mean, shortest and longest runtime per start decade and genre, sorted by both.

    A genre listed twice on a title counts twice; the mean is a 32-bit float quotient.
    """
    rows = basics.where("runtimeMinutes is not null and genres is not null and startYear is not null")
    decade = (F.floor(F.col("startYear") / 10) * 10).cast("int")
    items = rows.select(decade.alias("decade"), F.explode("genres").alias("genre"), "runtimeMinutes")
    return (items.groupBy("decade", "genre")
            .agg(mean32(F.sum("runtimeMinutes"), F.count("runtimeMinutes")).alias("avg_runtime"), F.min("runtimeMinutes").alias("min_runtime"),
                 F.max("runtimeMinutes").alias("max_runtime")).orderBy("decade", "genre"))


GENRE_RUNTIME_STATS_BY_DECADE_SQL = """
SELECT CAST(floor(startYear / 10) * 10 AS INT) AS decade, genre,
  CAST(CAST(sum(runtimeMinutes) AS FLOAT) / CAST(count(*) AS FLOAT) AS FLOAT) AS avg_runtime,
  min(runtimeMinutes) AS min_runtime, max(runtimeMinutes) AS max_runtime
FROM (SELECT unnest(genres) AS genre, runtimeMinutes, startYear FROM title_basics
      WHERE runtimeMinutes IS NOT NULL AND genres IS NOT NULL AND startYear IS NOT NULL)
GROUP BY ALL ORDER BY decade, genre
"""


def rated_share_by_type(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title type: its titles, how many carry a rating, their share and mean votes.

    A title with several ratings counts once, with its largest number of votes.
    """
    votes = ratings.groupBy("tconst").agg(F.max("numVotes").alias("votes"))
    titles = basics.select("titleType", "tconst").distinct().join(votes, "tconst", "left")
    return (titles.groupBy("titleType")
            .agg(F.count("tconst").alias("titles"), F.count("votes").alias("rated_titles"), F.avg("votes").alias("mean_votes"))
            .select("titleType", "titles", "rated_titles", (F.col("rated_titles") / F.col("titles")).alias("rated_share"), "mean_votes"))


RATED_SHARE_BY_TYPE_SQL = """
SELECT titleType, count(*) AS titles, count(votes) AS rated_titles, count(votes) / count(*) AS rated_share,
  avg(votes) AS mean_votes
FROM (SELECT DISTINCT titleType, tconst FROM title_basics)
LEFT JOIN (SELECT tconst, max(numVotes) AS votes FROM title_ratings GROUP BY tconst) USING (tconst)
GROUP BY titleType
"""
