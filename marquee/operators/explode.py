"""Unnesting steps: one row per genre item and one row per credited person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import merge_lists


def explode_genres(basics: DataFrame, *keep: str) -> DataFrame:
    """One row per genre item, repeats kept; a null or empty list gives no row."""
    return basics.select(*keep, F.explode("genres").alias("genre"))


def credit_ids(directors: str = "directors", writers: str = "writers"):
    """Directors then writers of a crew row, null lists empty, repeats removed."""
    return merge_lists(directors, writers)


def present_ids():
    """``credit_ids`` without nulls."""
    return F.filter(credit_ids(), lambda x: x.isNotNull())


def explode_credits(crew: DataFrame, *keep: str) -> DataFrame:
    """One row per distinct person credited as director or writer on each crew row."""
    return crew.select("tconst", *keep, F.explode(credit_ids()).alias("nconst"))


def explode_roles(crew: DataFrame) -> DataFrame:
    """One row per (tconst, nconst, role) with role 'director' or 'writer', repeats removed."""
    d = crew.select("tconst", F.explode(F.array_distinct("directors")).alias("nconst"),
                    F.lit("director").alias("role"))
    w = crew.select("tconst", F.explode(F.array_distinct("writers")).alias("nconst"),
                    F.lit("writer").alias("role"))
    return d.unionByName(w)
