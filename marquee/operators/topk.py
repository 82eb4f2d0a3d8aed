"""Top-k per group and total sorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most k rows per group and a huge group never
    reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= F.lit(int(k))))
