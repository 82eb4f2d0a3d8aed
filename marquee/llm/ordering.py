"""Positions in a total order, found without gathering the order in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 1024


def spread(*keys: Column | str, seed: int = 0) -> Column:
    """One of ``SPREAD`` pseudo-random parts of a group, decided by the keys alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(SPREAD)).cast("int")


def with_start(rows: DataFrame, per: list[str], levels: list[str], order: list[str], amount: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over all rows that come before a row.

    Rows are ordered by ``levels``, then ``order``; sums begin anew for each value of
    ``per``. No column of ``per`` and ``levels`` may be null. Totals of the levels are
    summed first, coarse to fine, so a window only ever holds the rows of one
    finest group or the totals of one coarser group.
    """
    parts = rows.groupBy(*per, *levels).agg(F.sum(amount).alias("_total"))
    offsets = parts
    for i, level in enumerate(levels):
        before = Window.partitionBy(*per, *levels[:i]).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        totals = parts.groupBy(*per, *levels[:i + 1]).agg(F.sum("_total").alias("_sum"))
        offset = totals.select(*per, *levels[:i + 1], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias(f"_at{i}"))
        offsets = offsets.join(offset, [*per, *levels[:i + 1]])
    at = sum((F.col(f"_at{i}") for i in range(len(levels))), F.lit(0))
    offsets = offsets.select(*per, *levels, at.alias("_at"))
    before = Window.partitionBy(*per, *levels).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(amount).over(before), F.lit(0))
    return (rows.withColumn("_within", within).join(offsets, [*per, *levels])
            .withColumn("start", F.col("_at") + F.col("_within")).drop("_at", "_within"))
