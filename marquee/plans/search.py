"""Title search: an inverted index over all titles and BM25 ranking on top of it.

The index lists, for every word, the texts that hold it. It is stored in the order of its
words, so a search reads only the parts that hold its own words, and it serves until the
title table changes. A word that a large share of all titles has is spread over many files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.topk import top_k_per_group

SEARCHES = ("silent river", "The Last Lantern", "Episode 3.12", "Ténèbres")
WORD = r"[\p{L}\p{M}\p{Nd}]+"

#: One row per word of a text; ``leads`` marks one row of each text.
TITLE_INDEX = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("tconst", T.StringType()), T.StructField("text", T.IntegerType()),
    T.StructField("length", T.IntegerType()), T.StructField("leads", T.BooleanType())])


def search_words(text: Column) -> Column:
    """The distinct words of a text in lower case; null has none."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    return F.coalesce(found, F.array().cast("array<string>"))


def title_index(basics: DataFrame) -> DataFrame:
    """The words of both titles of every title id, in the order of the words.

    Equal titles count as two texts. ``length`` is the number of distinct words of the text.
    """
    titles = basics.select("tconst", "primaryTitle", "originalTitle").dropDuplicates(["tconst"])
    texts = titles.select("tconst", F.posexplode(F.array(search_words(F.col("primaryTitle")), search_words(F.col("originalTitle"))))
                          .alias("text", "words"))
    words = texts.select("tconst", "text", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    return (words.select("word", "tconst", "text", "length", (F.col("place") == 0).alias("leads"))
            .repartitionByRange("word", "tconst").sortWithinPartitions("word", "tconst"))


def title_search(index: DataFrame, basics: DataFrame, ratings: DataFrame, searches: Iterable[str] = SEARCHES,
                 k: int = 10) -> DataFrame:
    """The k best titles for each search text: ``search, rank, tconst, title, score``.

    A title scores as the better of its two texts, by BM25 over the distinct words that it shares
    with the search. Equal scores go to the title with more votes, then to the smaller id.
    Titles without a shared word are never found; a search without words finds nothing.
    """
    spark = index.sparkSession
    asked = (spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
             .select("search", F.explode(search_words(F.col("search"))).alias("word")))
    words = sorted({r.word for r in asked.collect()})
    size = index.agg(F.count_if("leads").alias("texts"), F.count(F.lit(1)).alias("words")).first()
    hits = index.where(F.col("word").isin(words))
    held = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Decimal weights add up to the same sum in any order, so equal scores are equal.
    weight = F.log(1 + (size.texts - F.col("n") + 0.5) / (F.col("n") + 0.5)).cast("decimal(20,15)")
    fit = 2.2 / (1 + 1.2 * (0.25 + 0.75 * F.col("length") * size.texts / max(size.words, 1)))
    scores = (hits.join(F.broadcast(asked.join(held, "word").select("search", "word", weight.alias("weight"))), "word")
              .groupBy("search", "tconst", "text", "length").agg(F.sum("weight").cast("double").alias("weight"))
              .groupBy("search", "tconst").agg(F.max(F.col("weight") * fit).alias("score")))
    votes = ratings.groupBy("tconst").agg(F.max("numVotes").alias("votes"))
    best = top_k_per_group(scores.join(votes, "tconst", "left"), ["search"],
                           [F.desc("score"), F.coalesce("votes", F.lit(0)).desc(), F.col("tconst")], k)
    titles = basics.select("tconst", F.col("primaryTitle").alias("title")).join(best.select("tconst"), "tconst", "left_semi")
    return best.join(titles.dropDuplicates(["tconst"]), "tconst").select("search", "rank", "tconst", "title", "score")


TITLE_SEARCH_SQL = r"""
WITH searches AS (SELECT unnest(['silent river', 'The Last Lantern', 'Episode 3.12', 'Ténèbres']) AS search),
asked AS (SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM searches),
titles AS (SELECT tconst, any_value(primaryTitle) AS title, any_value(originalTitle) AS original FROM title_basics GROUP BY tconst),
texts AS (
  SELECT tconst, kind, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+')) AS words
  FROM (SELECT tconst, 1 AS kind, title AS text FROM titles UNION ALL SELECT tconst, 2, original FROM titles)
), full_texts AS (SELECT * FROM texts WHERE len(words) > 0),
size AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM full_texts),
hits AS (SELECT tconst, kind, len(words) AS length, unnest(words) AS word FROM full_texts),
held AS (SELECT word, count(*) AS n FROM hits GROUP BY word),
scored AS (
  SELECT search, tconst, kind,
         sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * length / mean))) AS score
  FROM hits JOIN asked USING (word) JOIN held USING (word) CROSS JOIN size GROUP BY ALL
), best AS (SELECT search, tconst, max(score) AS score FROM scored GROUP BY ALL),
votes AS (SELECT tconst, max(numVotes) AS votes FROM title_ratings GROUP BY tconst)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, coalesce(votes, 0) DESC, tconst) AS INT) AS rank,
       tconst, title, score
FROM best LEFT JOIN votes USING (tconst) JOIN titles USING (tconst)
QUALIFY rank <= 10
"""
