"""Sorting, top-k and running totals that avoid processing an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotlex.sources import scratch

SortOrder = Sequence[Column | str]


def frequency_order() -> SortOrder:
    """Return a descending frequency order, with ties broken by word for determinism."""
    return [F.desc("freq"), F.asc("word")]


def sort_by_frequency(frequencies: DataFrame) -> DataFrame:
    """Sort ``(word, freq)`` rows by :func:`frequency_order` using a parallel range sort."""
    return frequencies.orderBy(*frequency_order())


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending: numbers by value, strings by UTF-8 bytes (so ``"10"`` precedes ``"9"``)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, by: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle, so even a large group shuffles only ``k`` rows per
    task. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def first_per_group(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, by, order, 1).drop("place")


def collect_ranked_list(column: str) -> Column:
    """Collect ``column`` from a group of :func:`top_k` rows into an array in rank order."""
    return F.sort_array(F.collect_list(F.struct("place", column)))[column]


def running_totals(
    df: DataFrame,
    order: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of each measure within each ``by`` group, sorted by ``order``.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned into
    even slices that are summed in parallel. When a group spans slices, its earlier total is added
    as an offset. The slices are materialized so that retried tasks see the same boundaries.
    """
    sliced_df = scratch.materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    sliced_df = sliced_df.withColumn("_group", F.struct(*by) if by else F.lit(0))
    cumulative_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(measure).over(cumulative_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, measure in measures.items()
    }
    # Safe to broadcast: there is at most one row per slice, regardless of data size.
    offsets_df = F.broadcast(_slice_offsets(sliced_df, measures))
    joined_df = sliced_df.join(offsets_df, ["_slice", "_group"], "left")
    return joined_df.withColumns(totals).select(*df.columns, *measures)


def _slice_offsets(sliced_df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return each slice's offset: the cumulative totals of the previous slice's last group."""
    sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    group_totals_df = sliced_df.groupBy("_slice", "_group").agg(*sum_exprs)
    last_groups_df = first_per_group(group_totals_df, ["_slice"], [F.desc("_group")])
    group_window = Window.partitionBy("_group").orderBy("_slice")
    return last_groups_df.select(
        "_group",
        F.struct(
            *[F.sum(name).over(group_window).alias(name) for name in measures]
        ).alias("_carried"),
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
    )


def number_rows(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive bigint row numbers within each group; see :func:`running_totals`."""
    numbered_df = running_totals(df, order, {output_col: F.lit(1)}, by)
    return numbered_df.withColumn(output_col, F.col(output_col) + (start - 1))
