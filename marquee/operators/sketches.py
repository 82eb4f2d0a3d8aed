"""Approximate aggregates with stated error bounds, all mergeable across partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% leaves a 5% bound
# five standard deviations wide.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the returned value's rank lies within
# n / QUANTILE_ACCURACY of the requested rank.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the number of distinct values."""
    return F.approx_count_distinct(c, rsd)


def approx_median(c: Column | str, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """A value whose rank is within n / accuracy of the median rank."""
    return F.percentile_approx(c, 0.5, accuracy)
