"""Repartition rows into small partitions before they are exploded.

An aggregation task holds all its keys in memory. For high-cardinality keys, such as phrases or
per-movie words, the keys of one file split take gigabytes and spill to disk. Shuffling the rows
before exploding them is cheaper, and keeps the load per task constant regardless of input size.
"""

import math

from pyspark.sql import Column, DataFrame

from plotlex import settings
from plotlex.sources import paths

# An input that fits in this many target-size partitions is not worth an extra shuffle.
_SMALL_INPUT_PARTITIONS = 4

# Sorting takes about half the memory of aggregation, so sort partitions are larger by this factor.
_SORT_PARTITION_FACTOR = 2


def estimate_partition_count(df: DataFrame, size: int | None = None) -> int:
    """Return the partition count for ``size`` bytes, by default the input file size of ``df``."""
    spark = df.sparkSession
    size = paths.estimate_input_size(df) if size is None else size
    n_partitions = math.ceil(size / settings.CHUNK_BYTES.get(spark))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def is_small_input(df: DataFrame, size: int) -> bool:
    """Return whether ``size`` bytes of input is small enough for Spark's default partitioning."""
    return size <= _SMALL_INPUT_PARTITIONS * settings.CHUNK_BYTES.get(df.sparkSession)


def repartition_if_large(df: DataFrame, *by: str, size: int | None = None) -> DataFrame:
    """Hash-partition a large input on ``by`` into :func:`estimate_partition_count` partitions."""
    size = paths.estimate_input_size(df) if size is None else size
    return (
        df
        if is_small_input(df, size)
        else df.repartition(estimate_partition_count(df, size), *by)
    )


def repartition_for_sort(
    df: DataFrame, *by: Column | str, by_range: bool = False, size: int | None = None
) -> DataFrame:
    """Hash- or range-partition ``df`` on ``by`` into partitions small enough to sort.

    Spark's default partitioning is sized by compressed bytes and capped at a fixed partition count.
    """
    size = paths.estimate_input_size(df) if size is None else size
    repartition = df.repartitionByRange if by_range else df.repartition
    if is_small_input(df, size):
        return repartition(*by)
    return repartition(
        estimate_partition_count(df, size // _SORT_PARTITION_FACTOR), *by
    )


def repartition_by_range_if_large(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition a large input into partitions small enough to sort.

    A subsequent sort by ``sort_cols`` then needs no further shuffle. Small inputs are unchanged.
    """
    return (
        df
        if is_small_input(df, paths.estimate_input_size(df))
        else repartition_for_sort(df, *sort_cols, by_range=True)
    )
