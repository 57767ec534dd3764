"""Exact integer bucketing and stable score comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond 2**53."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("bigint")


def score_sort_key(score: Column | str) -> Column:
    """Return a sort key that compares scores to six decimals, ignoring floating-point noise."""
    value = F.col(score) if isinstance(score, str) else score
    return F.rint(value * 1e6)
