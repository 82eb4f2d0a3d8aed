"""Grouped aggregates. All of them combine partially before the shuffle, so hot
keys (a handful of genres, the unnamed-person group, one prolific director) cost one
row per map task rather than one task holding the whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import mean32


def group_stats(df: DataFrame, keys: list[str] | str, value: str, prefix: str,
                count_alias: str | None = None) -> DataFrame:
    """Mean (32-bit float), minimum and maximum of ``value`` per key.

    The sum is exact (64-bit) and only the final quotient is rounded, as a float
    mean of float operands.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.sum(F.col(value).cast("long")).alias("_sum"), F.count(F.col(value)).alias("_n"),
            F.min(value).alias(f"min_{prefix}"), F.max(value).alias(f"max_{prefix}")]
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, mean32("_sum", "_n").alias(f"avg_{prefix}"), f"min_{prefix}", f"max_{prefix}"]
    if count_alias:
        cols.append(F.col("_n").alias(count_alias))
    return out.select(*cols)


def best_per_group(df: DataFrame, keys: list[str], score: str, label: str,
                   *more_labels: str) -> DataFrame:
    """Top-1 per key: highest score, ties to the smallest label (then further labels).

    Written as ``min`` over a struct (-score, label, ...) so it aggregates partially.
    """
    ordered = F.struct((-F.col(score)).alias("neg"), F.col(label).alias("l0"),
                       *[F.col(c).alias(f"l{i + 1}") for i, c in enumerate(more_labels)],
                       F.col(score).alias("score"))
    best = df.groupBy(*keys).agg(F.min(ordered).alias("_best"))
    return best.select(*keys, F.col("_best.l0").alias(label),
                       *[F.col(f"_best.l{i + 1}").alias(c) for i, c in enumerate(more_labels)],
                       F.col("_best.score").alias(score))


def count_distinct_per_group(df: DataFrame, keys: list[str] | str, value: str,
                             alias: str) -> DataFrame:
    """Exact number of distinct values per key.

    Spark plans it as a distinct on (keys, value) followed by a partial count, so no
    group's values are ever held together.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count_distinct(value).alias(alias))


def having_at_least(df: DataFrame, column: str, minimum: int) -> DataFrame:
    """Keep groups whose aggregate is at least ``minimum`` (a HAVING clause)."""
    return df.where(F.col(column) >= F.lit(minimum))


def last_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order_by``.

    ``max`` over a struct led by the order columns; ties on the order columns go
    to the larger remaining values, which only matters for exact duplicates.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    return (df.groupBy(key).agg(F.max(packed).alias("_last"))
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in [*order_by, *rest]]))
