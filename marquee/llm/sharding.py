"""Shards cut from a Hilbert curve over document metadata.

Each metadata dimension is quantised to a few bits; the cells of the resulting grid are
ordered along a Hilbert curve, which keeps neighbouring cells together in every dimension
at once. Runs of that order become shards, so a filter on any of the dimensions leaves
most shards' value ranges untouched and their files unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marquee.llm.ordering import spread, with_start
from marquee.scratch import Scratch


def hilbert_index(axes: list[Column], bits: int) -> Column:
    """Position along the Hilbert curve of a grid point with ``bits`` bits per axis.

    Works from the highest bit down: each step mirrors or swaps the lower bits of the
    axes so that the sub-cube's own curve joins its neighbours', then the axes are Gray
    coded and their bits interleaved.
    """
    n = len(axes)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(n)]) if bits > 1 else None
    point = F.array(*[a.cast("int") for a in axes])

    def turn(x: Column, s: Column) -> Column:
        high = x[s["i"]].bitwiseAND(s["q"]) != 0
        swap = x[0].bitwiseXOR(x[s["i"]]).bitwiseAND(s["q"] - 1)
        return F.transform(x, lambda v, j: v.bitwiseXOR(
            F.when((j == 0) & high, s["q"] - 1).when((j == 0) | ((j == s["i"]) & ~high), swap).otherwise(0)))

    if steps is not None:
        point = F.aggregate(steps, point, turn)
    gray = F.aggregate(point, F.array().cast("array<int>"), lambda done, v: F.concat(
        done, F.array(F.when(F.size(done) > 0, F.element_at(done, -1)).otherwise(0).bitwiseXOR(v))))
    mask = F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]).cast("array<int>"), F.lit(0),
                       lambda t, q: t.bitwiseXOR(F.when(F.element_at(gray, -1).bitwiseAND(q) != 0, q - 1).otherwise(0)))
    places = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("i"))
                       for b in range(bits - 1, -1, -1) for i in range(n)])
    both = F.struct(gray.alias("x"), mask.alias("t"))
    return F.transform(F.array(both), lambda s: F.aggregate(places, F.lit(0).cast("long"), lambda d, p: (
        d * 2 + F.call_function("getbit", s["x"][p["i"]].bitwiseXOR(s["t"]), p["b"]))))[0]


def _coordinates(rows: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """Grid coordinates: numbers by equal-frequency cut points, anything else by hash; null is 0."""
    cells = 1 << bits
    numeric = [d for d in dimensions if isinstance(rows.schema[d].dataType, NumericType)]
    shares = [i / cells for i in range(1, cells)]
    cuts = rows.agg(*[F.percentile_approx(d, shares, 1000).alias(d) for d in numeric]).first() if numeric else {}
    return [F.coalesce(sum((F.col(d) > F.lit(c)).cast("int") for c in cuts[d] or []) + F.lit(0), F.lit(0))
            if d in numeric else F.when(F.col(d).isNull(), 0).otherwise(F.pmod(F.xxhash64(d), F.lit(cells))).cast("int")
            for d in dimensions]


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, id_col: str = "doc_id",
                   text_col: str = "text", bits: int = 4) -> DataFrame:
    """Deal all rows into ``shards`` runs of the curve whose row counts differ by one at most.

    Returns ``id_col, size, text_crc32, curve, shard, slot``: the text's UTF-8 bytes plus
    16, its unsigned CRC-32, the cell's place on the curve, the shard and the row's place
    in it, gapless from 0. Null texts count as empty and null metadata as the lowest
    coordinate. Rows that repeat an id are placed one by one. With fewer rows than shards,
    some shards stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scratch = Scratch(docs.sparkSession, "shards")
    rows = scratch.write(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.lit(1).alias("one"),
        *[(F.length(text) if d == text_col else F.col(d)).alias(f"dim{i}") for i, d in enumerate(dimensions)]))
    axes = _coordinates(rows, [f"dim{i}" for i in range(len(dimensions))], bits)
    names = [f"axis{i}" for i in range(len(axes))]
    placed = rows.select("id", "size", "crc", "one", spread(F.col("id"), F.col("crc")).alias("part"),
                         *[a.alias(n) for a, n in zip(axes, names)])
    cells = placed.select(*names).distinct().withColumn("curve", hilbert_index([F.col(n) for n in names], bits))
    ordered = scratch.write(placed.join(cells, names).drop(*names))
    total = ordered.count()
    ranked = with_start(ordered, [], ["curve", "part"], ["id", "size", "crc"], "one")
    shard = F.expr(f"start * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards} - 1) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int"))
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "curve", "shard",
                    (F.col("start") - first).cast("long").alias("slot")))


def write_shards(docs: DataFrame, placement: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the rows of ``docs`` in one folder per shard, each in curve order; ids must be unique."""
    where = placement.select(id_col, "shard", "slot")
    (docs.join(where, id_col).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").parquet(path))
