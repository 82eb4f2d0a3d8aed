"""People who were entered more than once, found by nearly equal names and a shared title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.explode import credit_ids
from marquee.plans.movies import comparable_title
from marquee.scratch import Scratch

#: People of one title who are compared pair by pair; more of them are first looked up by parts of their names.
CROWD = 50


def titles_of_people(names: DataFrame, crew: DataFrame) -> DataFrame:
    """Distinct (nconst, tconst): credits as director or writer, and titles that people are known for."""
    credits = crew.select("tconst", F.explode(credit_ids()).alias("nconst"))
    known = names.select(F.explode("knownForTitles").alias("tconst"), "nconst")
    return credits.unionByName(known).where("tconst <> '' and nconst <> ''").distinct()


def _at_most_one_edit(a: str, b: str) -> Column:
    """Whether two names are equal or one character apart, inserted, deleted, replaced or swapped with its neighbour."""
    left, right = F.col(a), F.col(b)
    swapped = F.exists(F.sequence(F.lit(1), F.length(left) - 1), lambda i: F.concat(
        F.substring(left, F.lit(1), i - 1), F.substring(left, i + 1, F.lit(1)), F.substring(left, i, F.lit(1)),
        F.substring(left, i + 2, F.length(left))) == right)
    return (F.levenshtein(left, right, 1) >= 0) | (
        (F.length(left) == F.length(right)) & (F.levenshtein(left, right, 2) == 2) & swapped)


def misspelt_people(names: DataFrame, crew: DataFrame, *, crowd: int = CROWD) -> DataFrame:
    """Pairs of people with a title in common whose names are equal or one edit apart.

    An edit inserts, deletes or replaces a character or swaps two neighbours. The people of a
    title are compared with each other, which costs no more than ``crowd`` comparisons a credit. A title
    with more people lists every name with each character left out in turn, and only people who meet
    there are compared: two names one edit apart become equal when each loses at most one character.
    So the work grows with the credits, and only crowded titles store more than the credits themselves.

    Returns ``nconst_a, nconst_b, edits, shared_titles``. Names count in lower case with single
    inner spaces; null and empty ones match nothing.
    """
    people = names.select("nconst", comparable_title("primaryName").alias("name")).where("name <> ''")
    entries = Scratch(names.sparkSession, "people-of-titles").write(titles_of_people(names, crew).join(people, "nconst"))
    crowded = entries.groupBy("tconst").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") > crowd).select("tconst")
    left_out = F.transform(F.sequence(F.lit(0), F.length("name")), lambda i: F.xxhash64(F.when(i == 0, F.col("name")).otherwise(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name"))))))
    few = entries.join(crowded, "tconst", "left_anti")
    many = entries.join(crowded, "tconst", "left_semi").select("*", F.explode(F.array_distinct(left_out)).alias("rest"))

    def near(people: DataFrame, *keys: str) -> DataFrame:
        a, b = (people.select(*keys, F.col("nconst").alias(f"nconst_{x}"), F.col("name").alias(f"name_{x}")) for x in "ab")
        return (a.join(b, list(keys)).where("nconst_a < nconst_b").where(_at_most_one_edit("name_a", "name_b"))
                .select("tconst", "nconst_a", "nconst_b", F.when(F.col("name_a") == F.col("name_b"), 0).otherwise(1).alias("edits")))

    pairs = near(few, "tconst").unionByName(near(many, "tconst", "rest").distinct())
    return pairs.groupBy("nconst_a", "nconst_b", "edits").agg(F.count(F.lit(1)).alias("shared_titles"))


MISSPELT_PEOPLE_SQL = """
WITH people AS (
  SELECT DISTINCT nconst, trim(regexp_replace(lower(primaryName), ' +', ' ', 'g'), ' ') AS name FROM name_basics
), entries AS (
  SELECT DISTINCT tconst, unnest(list_concat(coalesce(directors, []), coalesce(writers, []))) AS nconst FROM title_crew
  UNION
  SELECT DISTINCT unnest(knownForTitles), nconst FROM name_basics
)
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, CAST(damerau_levenshtein(p.name, q.name) AS INT) AS edits,
       count(DISTINCT a.tconst) AS shared_titles
FROM entries a JOIN entries b ON a.tconst = b.tconst AND a.nconst < b.nconst
JOIN people p ON a.nconst = p.nconst JOIN people q ON b.nconst = q.nconst
WHERE a.tconst <> '' AND p.name <> '' AND q.name <> '' AND damerau_levenshtein(p.name, q.name) <= 1
GROUP BY ALL
"""
