"""Row filters of the analyses, as plain predicates Catalyst can push into the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_present(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every given column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def title_test(title_type: str, years: tuple[int, int] | None,
               type_col: str = "titleType", year_col: str = "startYear"):
    """Predicate: the type equals title_type exactly and the year lies within years.

    Equality, not a substring search; case and spaces matter, and a null type or
    year fails. ``years`` of None keeps every non-null year.
    """
    cond = F.col(type_col) == F.lit(title_type)
    if years is None:
        return cond & F.col(year_col).isNotNull()
    lo, hi = years
    return cond & F.col(year_col).between(F.lit(int(lo)), F.lit(int(hi)))


def filter_titles(basics: DataFrame, title_type: str = "movie",
                  years: tuple[int, int] | None = None) -> DataFrame:
    """Keep titles of one type whose start year lies within an inclusive range."""
    return basics.where(title_test(title_type, years))


def rating_test(min_rating: float, min_votes: int,
                rating_col: str = "averageRating", votes_col: str = "numVotes"):
    """Predicate: rating and votes at or above the thresholds, compared as 32-bit floats.

    The threshold is cast to float so a stored 7.6 passes ``>= 7.6``; NaN never passes.
    """
    r = F.col(rating_col)
    return ((r >= F.lit(float(min_rating)).cast("float")) & ~F.isnan(r)
            & (F.col(votes_col) >= F.lit(int(min_votes))))


def filter_ratings(ratings: DataFrame, min_rating: float = 7.5, min_votes: int = 500_000) -> DataFrame:
    """Keep ratings meeting a minimum rating and a minimum vote count, both inclusive."""
    return ratings.where(rating_test(min_rating, min_votes))
