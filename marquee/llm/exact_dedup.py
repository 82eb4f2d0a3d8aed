"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed size. The distinct blocks are sorted and get
integer names; then adjacent names are paired and the distinct pairs get names in turn,
until one name is left for each text. Two texts end with the same name exactly when they
are equal, whatever their hashes do.

Long texts never travel as a whole: only distinct blocks are shuffled, after a local
reduction, and later rounds move integers, half as many each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.scratch import Scratch

BLOCK_BYTES = 4096


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _prints(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(seed + 1), block).alias("b"))


def _blocks(text: Column, size: int) -> Column:
    data = text.cast("binary")
    last = F.greatest(F.ceil(F.octet_length(text) / size).cast("int"), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _named(keys: DataFrame) -> DataFrame:
    """Distinct rows, each with an integer ``name``; to be written before use."""
    distinct = keys.distinct()
    return distinct.sortWithinPartitions(*distinct.columns).withColumn("name", F.monotonically_increasing_id())


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row with the group of equal texts that it belongs to.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``. Texts are equal when
    they are identical after ``normalised``; null equals empty. The row with the
    smallest id stays. Rows that repeat an id are rows of their own: one of them stays
    when theirs is the smallest id. A null id comes after all others. Other columns
    are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    seed = 0
    while True:
        # Names are given to the blocks themselves; the two 64-bit prints only carry them back.
        blocks = texts.select(F.explode(_blocks(F.col("text"), block_bytes)).alias("block"))
        keys = blocks.select("block", _prints(F.col("block"), seed).alias("print"))
        names = scratch.write(_named(keys).select("print", "name"))
        if not names.groupBy("print").count().where("count > 1").limit(1).count():
            break
        scratch.drop(names)
        seed += 2
    prints = F.transform(_blocks(F.col("text"), block_bytes), lambda block: _prints(block, seed))
    rows = scratch.write(texts.select(F.monotonically_increasing_id().alias("row"), "id",
                                      F.sha2("text", 256).alias("text_sha256"), prints.alias("prints")))
    tokens = rows.select("row", F.size("prints").alias("left"), F.posexplode("prints").alias("pos", "print"))
    tokens = scratch.write(tokens.join(names, "print").select("row", "left", "pos", "name"))
    scratch.drop(names)
    longest = tokens.agg(F.max("left")).first()[0] or 0
    ended = [tokens.where("left = 1").select("row", F.lit(0).alias("round"), "name")]
    while longest > 1:
        pairs = (tokens.where("left > 1").groupBy("row", "left", F.shiftright("pos", 1).alias("pos"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("first"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second")))
        names = scratch.write(_named(pairs.select("first", "second")))
        half = F.shiftright(F.col("left") + 1, 1).alias("left")
        tokens = scratch.write(pairs.join(names, ["first", "second"]).select("row", half, "pos", "name"))
        scratch.drop(names)
        ended.append(tokens.where("left = 1").select("row", F.lit(len(ended)).alias("round"), "name"))
        longest = (longest + 1) // 2
    identities = ended[0]
    for more in ended[1:]:
        identities = identities.unionByName(more)
    members = rows.select("row", "id", "text_sha256").join(identities, "row")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
    groups = members.groupBy("round", "name").agg(first, F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, ["round", "name"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a smaller id has, all columns as they are.

    Of rows that are equal in id and text, one stays.
    """
    kept = duplicate_groups(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("kept_sha"))
    own = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("sha"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha"))
    return own.dropDuplicates(["id", "sha"]).join(kept, same, "left_semi").select("row.*")
