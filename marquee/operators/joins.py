"""Equi-joins of the catalogue tables.

Join strategies are left to the optimizer: with adaptive execution a side that
turns out small at runtime is broadcast, and a partition swollen by one hot key is
split. ``join_bounded`` is the one explicit broadcast, used only for small verdict
tables whose row count is checked first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count ``join_bounded`` broadcasts; beyond it a shuffle join runs.
BROADCAST_MAX_ROWS = 200_000


def join_ratings(basics: DataFrame, ratings: DataFrame, how: str = "inner") -> DataFrame:
    """Titles joined to ratings on tconst; repeated keys on both sides multiply."""
    return basics.join(ratings, "tconst", how)


def join_people(credits: DataFrame, names: DataFrame, how: str = "inner") -> DataFrame:
    """Credits joined to people on nconst; unknown ids drop from an inner join."""
    return credits.join(names, "nconst", how)


def semi_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of left whose key occurs in right, each left row at most once."""
    return left.join(right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of left whose key does not occur in right."""
    return left.join(right, on, "left_anti")


def join_bounded(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join to a side that is broadcast only when its row count is at most max_rows.

    ``small`` should be materialised (checkpointed) by the caller: its count runs a
    job. Beyond the bound the join falls back to a shuffle join.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
