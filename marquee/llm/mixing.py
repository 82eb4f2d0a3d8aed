"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is a row of blocks of equally many words. Blocks go to sources one by one, each to the
source with the highest quotient target / (2 * blocks it has + 1), so every run of blocks holds
the sources in the target proportions; the runs become the mix's shards, which gives each
source a quota of blocks in every shard. A source's own text is cut into blocks of the same
size, and a seeded choice of these fills its quotas, starting over when all have been taken. The last
block is cut, or a part of one more is added, so that even the smallest source gets its
target to the nearest word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.ordering import SPREAD, spread, with_start
from marquee.scratch import Scratch

SHARDS = 16
#: Few documents are cut by the edges of blocks this long.
BLOCK_WORDS = 1 << 20
MAX_REPEATS = 3
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    ``sizes`` has ``source, source_size``, one row per source. Weights go to sources by
    code point, null last, and start over when there are more sources. They share the sum
    of all sizes; a target stops at ``max_repeats`` times its source's size, and the excess
    is shared again by weight. With sources in the order in which they reach their limit,
    the first whose limit is above its share gives the share of all that follow.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("full_at", "place")
    cycle = F.array(*[F.lit(w) for w in weights])
    ranked = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", cycle[F.col("place") % len(weights)])
              .withColumn("most", F.col("source_size") * max_repeats)
              .withColumn("full_at", F.col("most") / F.col("weight")))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    shared = (ranked.withColumn("share", left / F.sum("weight").over(after))
              .withColumn("level", F.min(F.when(F.col("share") <= F.col("full_at"), F.struct("full_at", "place", "share")))
                              .over(everything)["share"]))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return shared.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def block_quotas(targets: DataFrame, blocks: int | None = None, shards: int = SHARDS) -> DataFrame:
    """Blocks per shard and source by highest quotients: ``source, shard, quota``.

    Without ``blocks`` there is one for each word of the targets. Among n sources, one with
    the share p of all targets wins at least ``p * (blocks - n / 2) - 1 / 2`` blocks and at most
    ``p * (blocks + n / 2) + 1 / 2``, so only the quotients between the two are formed. Equal
    quotients go to the source that comes first by code point.
    """
    whole, so_far = Window.partitionBy(), Window.partitionBy("shard")
    count = F.round(F.sum("target").over(whole)).cast("long") if blocks is None else F.lit(blocks).cast("long")
    shared = (targets.where("target > 0")
              .select("source", "target", (F.col("target") / F.sum("target").over(whole)).alias("share"),
                      (F.count(F.lit(1)).over(whole) / 2).alias("half"), count.alias("blocks"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .withColumn("end", F.expr(f"((shard + 1) * blocks + {shards - 1}) div {shards}"))
              .withColumn("sure", F.greatest(F.lit(0), F.floor(F.expr("share * (end - half) - 0.5"))))
              .withColumn("most", F.ceil(F.expr("share * (end + half) + 0.5")))
              .withColumn("open", F.col("end") - F.sum("sure").over(so_far)))
    by_quotient = so_far.orderBy(F.desc("quotient"), F.col("source").isNull(), "source")
    won = (shared.withColumn("had", F.explode(F.expr("sequence(sure, most - 1)")))
           .withColumn("quotient", F.col("target") / (2 * F.col("had") + 1))
           .withColumn("turn", F.row_number().over(by_quotient))
           .groupBy("source", "shard").agg((F.first("sure") + F.count_if(F.col("turn") <= F.col("open"))).alias("total")))
    before = F.lag("total", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return won.select("source", "shard", (F.col("total") - before).alias("quota")).where("quota > 0")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _shares(sizes: DataFrame, weights: list[int], block_words: int, shards: int) -> DataFrame:
    """What each source gives: ``key, source_size, target, words`` and its quotas of blocks.

    ``quotas`` lists the shards that the source has blocks in, with the number of its blocks up to each.
    """
    source = F.when(F.col("key") != "", F.expr("substring(key, 2)"))
    targets = source_targets(sizes.select(source.alias("source"), "source_size"), weights)
    words = block_quotas(targets, shards=1).select(F.col("source").alias("of"), F.col("quota").alias("words"))
    so_far = Window.partitionBy("source").orderBy("shard")
    dealt = (block_quotas(targets.withColumn("target", F.col("target") / block_words), shards=shards)
             .withColumn("end", F.sum("quota").over(so_far))
             .groupBy(F.col("source").alias("from")).agg(F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("quotas")))
    return (targets.join(words, F.col("source").eqNullSafe(F.col("of")), "left")
            .join(dealt, F.col("source").eqNullSafe(F.col("from")), "left")
            .select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target",
                    F.least(F.coalesce("words", F.lit(0)), F.col("source_size") * MAX_REPEATS).alias("words"), "quotas"))


def _chosen_blocks(pieces: DataFrame, shares: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """Each block of a source with the words taken of it after all whole rounds, and the shards it goes to.

    Blocks are taken in a seeded order, the source's short last one at the end of each round.
    """
    blocks = (pieces.groupBy("key", "block").agg(F.sum(F.col("to") - F.col("from")).alias("words_here"))
              .withColumn("part", F.when(F.col("words_here") < block_words, SPREAD).otherwise(spread("block", seed=seed + 1))))
    ordered = with_start(blocks, ["key"], ["part"], ["block"], "words_here").join(shares, "key")
    rounds, rest = F.expr("words div source_size"), F.expr("words % source_size")
    last = F.least(F.col("words_here"), F.greatest(F.lit(0), rest - F.col("start")))
    turn = lambda i: F.expr(f"start div {block_words}") + i * F.ceil(F.col("source_size") / block_words)
    shard = lambda i: F.coalesce(F.get(F.filter("quotas", lambda q: q["end"] > turn(i)), F.lit(0))["shard"], F.lit(shards - 1))
    times = rounds + (last > 0).cast("int")
    return ordered.select("key", "block", last.alias("last"), F.when(
        times > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(times - 1, F.lit(0))), shard)).alias("shards"))


def mix(docs: DataFrame, weights: list[int], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 0, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``id_col, size, source_size, target, taken, shards``, one row per input row. Documents
    are taken whole, some more often than others, but for those at the edge of a block; none is
    taken more than ``MAX_REPEATS`` times. ``shards`` names the shards of the mix that hold
    the document's blocks. The choice depends on ids and the seed only, so reruns agree. Texts that are null or
    hold no word have size 0 and are never taken. Null is a source of its own. Rows that repeat an
    id are documents of their own.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    key = F.concat(F.lit("="), F.col(source_col).cast("string"))
    rows = scratch.write(docs.select(F.col(id_col).alias("id"), F.coalesce(key, F.lit("")).alias("key"),
                                     word_count(F.col(text_col)).alias("size"))
                         .withColumn("part", spread(F.col("id"), seed=seed)))
    shares = scratch.write(_shares(rows.groupBy("key").agg(F.sum("size").alias("source_size")), weights, block_words, shards))
    if shares.count() <= 100_000:
        shares = F.broadcast(shares)
    placed = scratch.write(with_start(rows, ["key"], ["part"], ["id", "size"], "size").select("key", "id", "size", "start"))
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
              .withColumn("from", F.greatest("start", F.col("block") * block_words))
              .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)))
    chosen = _chosen_blocks(pieces, shares, block_words, shards, seed)
    here = F.greatest(F.lit(0), F.least(F.col("to") - F.col("from"), F.col("last") - (F.col("from") - F.col("block") * block_words)))
    taken = (pieces.join(chosen, ["key", "block"]).groupBy("key", "id", "size", "start")
             .agg(F.sum(here).alias("part"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("shards")))).alias("shards")))
    unused = placed.where("size = 0").select("key", "id", "size", "start", F.lit(0).cast("long").alias("part"),
                                             F.array().cast("array<int>").alias("shards"))
    whole = F.when(F.col("size") > 0, F.expr("words div source_size") * F.col("size")).otherwise(0)
    return (taken.unionByName(unused).join(shares, "key")
            .select(F.col("id").alias(id_col), "size", "source_size", "target", (whole + F.col("part")).cast("long").alias("taken"), "shards"))


def mixed_texts(docs: DataFrame, weights: list[int], id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, all columns as they are.

    A document that is taken in part gives its first words, joined by one space. Documents
    that the mix doesn't take are left out. Rows equal in id and size are taken alike.
    """
    plan = (mix(docs, weights, id_col, text_col, source_col, seed=seed).where("taken > 0")
            .select(F.col(id_col).alias("of"), F.col("size").alias("of_size"), "taken").dropDuplicates(["of", "of_size"]))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       word_count(F.col(text_col)).alias("size"))
    part = F.expr("cast(taken % size as int)")
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)), F.lit(1), part), " ")
    copies = F.concat(F.array_repeat("text", F.expr("cast(taken div size as int)")),
                      F.when(part > 0, F.array(first)).otherwise(F.array().cast("array<string>")))
    taken = rows.join(plan, F.col("id").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")))
    return (taken.withColumn("copy", F.explode(copies))
            .select(*[F.col("copy").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]))
