"""Cogroup two keyed tables without the row fan-out of a join.

Both sides become ``(id, tag, val)`` rows. Within an id, values are ordered by tag and then by UTF-8
bytes. Duplicates and empty strings are kept, null values are skipped, and null ids form one group.

Duplicate values are pre-aggregated into counts before the first shuffle and expanded at the end, so
a serial that credits the same actors in every episode does not become a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotlex.operators.portions import repartition_for_sort
from plotlex.operators.ranking import running_totals

LEFT, RIGHT = 1, 2

# Duplicates of a value are numbered in runs of this length, which are distributed across tasks.
_RUN_LENGTH = 50_000


def tagged_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two (key, value) tables as ``(id, tag, val)``, tagged ``LEFT`` and ``RIGHT``."""

    def add_tag(df: DataFrame, tag: int) -> DataFrame:
        return df.toDF("id", "val").select("id", F.lit(tag).alias("tag"), "val")

    return add_tag(left, LEFT).unionByName(add_tag(right, RIGHT))


def count_values(tagged: DataFrame) -> DataFrame:
    """Count duplicates as ``(id, tag, val, copies)``. A no-op if ``copies`` is already present."""
    if "copies" in tagged.columns:
        return tagged
    return tagged.groupBy("id", "tag", "val").agg(F.count("*").alias("copies"))


def group_values(
    tagged: DataFrame, by_range: bool = False, size: int | None = None
) -> DataFrame:
    """Return ``(id, left_values, right_values)`` with sorted arrays, empty for a missing side.

    Each distinct value of an id is shuffled to that id's partition once. A row is limited to 2 GB;
    use :func:`number_within_group` for larger groups. With ``by_range`` the result is
    range-partitioned by id, so sorting it by id needs no further shuffle. ``size`` is the input
    size in bytes, for rows that are not read directly from files.
    """
    grouped = repartition_for_sort(
        count_values(tagged), "id", by_range=by_range, size=size
    ).groupBy("id")
    return grouped.agg(
        _collect_sorted_values(LEFT).alias("left_values"),
        _collect_sorted_values(RIGHT).alias("right_values"),
    )


def _collect_sorted_values(tag: int) -> Column:
    """Collect one side's values into a sorted array, repeating each value ``copies`` times."""
    entry = F.when(
        (F.col("tag") == tag) & F.col("val").isNotNull(), F.struct("val", "copies")
    )
    entries = F.sort_array(F.collect_list(entry))
    return F.flatten(
        F.transform(
            entries, lambda entry: F.array_repeat(entry.val, entry.copies.cast("int"))
        )
    )


def cogroup(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the full outer cogroup of two (key, value) tables; see :func:`group_values`."""
    return group_values(tagged_union(left, right))


def sort_within_group(tagged: DataFrame) -> DataFrame:
    """Return ``(id, vals)`` with each id's sorted left values followed by its right values."""
    return group_values(tagged).select(
        "id", F.concat("left_values", "right_values").alias("vals")
    )


def concat_by_key(
    tagged: DataFrame, by_range: bool = False, size: int | None = None
) -> DataFrame:
    """Return ``(id, n_left, n_right, joined)`` with each id's values as a comma-separated string.

    Commas inside values are not escaped. Use :func:`group_values` for a lossless result.
    """
    return group_values(tagged, by_range, size).select(
        "id",
        F.array_size("left_values").cast("bigint").alias("n_left"),
        F.array_size("right_values").cast("bigint").alias("n_right"),
        F.concat_ws(",", "left_values", "right_values").alias("joined"),
    )


def number_within_group(tagged: DataFrame) -> DataFrame:
    """Return ``(id, pos, tag, val)``, where ``pos`` is the 1-based row number within the id.

    Values are not collected into an array, so there is no limit on group size.
    """
    value_counts = count_values(tagged)
    ranges = running_totals(
        value_counts, ["tag", "val"], {"last": F.col("copies")}, by=["id"]
    )
    run_starts = F.sequence(
        F.col("last") - F.col("copies") + 1, "last", F.lit(_RUN_LENGTH)
    )
    runs = ranges.withColumn("first", F.explode(run_starts))
    parallelism = tagged.sparkSession.sparkContext.defaultParallelism
    has_multiple_runs = F.col("copies") > _RUN_LENGTH
    rebalanced = runs.filter(~has_multiple_runs).unionByName(
        runs.filter(has_multiple_runs).repartition(parallelism, "id", "first")
    )
    positions = F.sequence(
        "first", F.least(F.col("first") + (_RUN_LENGTH - 1), F.col("last"))
    )
    return rebalanced.select("id", F.explode(positions).alias("pos"), "tag", "val")
