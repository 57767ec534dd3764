"""Bounded-size sketches for approximate queries that avoid counting the full vocabulary."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotlex.functions.dates import utc_date
from plotlex.operators.counts import sum_or_zero
from plotlex.operators.tokens import word_rows

# 2**15 HyperLogLog registers: 32 KB per day and a standard error of 0.6%.
_REGISTER_BITS = 15

# The error of a frequent-items sketch with M counters is at most this factor times N / M.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def daily_vocabulary_sketches(plots: DataFrame) -> DataFrame:
    """Return ``(added_on, n_words, sketch)`` with a HyperLogLog of each UTC day's words."""
    dated_df = plots.filter(F.col("added_at").isNotNull()).withColumn(
        "added_on", utc_date("added_at")
    )
    return (
        word_rows(dated_df, "added_on")
        .groupBy("added_on")
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_agg(F.xxhash64("word"), _REGISTER_BITS).alias("sketch"),
        )
    )


def vocabulary_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts from one sketch per day."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("added_on"))
    return sketches.select(
        "added_on",
        "n_words",
        F.hll_sketch_estimate("sketch").alias("day_vocabulary"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_vocabulary"),
    )


def vocabulary_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct words in an inclusive date range, as a single ``vocabulary`` row."""
    in_range_df = sketches.filter(F.col("added_on").between(start_date, end_date))
    return in_range_df.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vocabulary")
    )


def frequent_words(
    tokens: DataFrame, min_share: float = 1 / 2_000, max_error: float = 1 / 10_000
) -> DataFrame:
    """Return ``(word, approx_freq, total_words)`` for the most frequent words in a single pass.

    Includes every word with at least ``min_share`` of all occurrences, and none with less than
    ``min_share - 2 * max_error``. The count error is at most ``max_error`` of all occurrences.
    These bounds are deterministic, not probabilistic. Only fixed-size sketches are shuffled.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    n_counters = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    threshold = min_share - max_error
    grouped = tokens.withColumn(
        "group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("group")
    partial_df = grouped.agg(
        F.count("*").alias("n"),
        F.call_function("approx_top_k_accumulate", F.col("word"), n_counters).alias(
            "sketch"
        ),
    )
    # Group by a constant: unlike a global aggregate, this never combines an empty set of sketches.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.sum("n").alias("total_words"),
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), n_counters)
    items_df = merged_df.select("total_words", F.inline(top_items))
    return items_df.filter(F.col("count") >= threshold * F.col("total_words")).select(
        F.col("item").alias("word"), F.col("count").alias("approx_freq"), "total_words"
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table of counters.

    The table has at most ``depth * width`` rows of ``(cell, count)``, and two sketches can be
    merged by summing per cell. The sketch never underestimates. With the default dimensions, the
    probability of overestimating by more than N / 100,000 is below 0.1%.
    """

    depth: int = 3
    width: int = 2**20

    def summarize(self, tokens: DataFrame) -> DataFrame:
        """Build the counter table from a DataFrame of word occurrences."""
        return tokens.select(self._cells().alias("cell")).groupBy("cell").count()

    def estimate(self, counters: DataFrame, words: DataFrame) -> DataFrame:
        """Return ``(word, approx_freq, total_words)`` per distinct word, using only counters."""
        joined_df = words.select("word", self._cells().alias("cell")).join(
            counters, "cell", "left"
        )
        min_count = F.min(F.coalesce("count", F.lit(0)))
        total = (
            counters.filter(F.col("cell") < self.width)
            .select(sum_or_zero("count"))
            .scalar()
        )
        estimates_df = joined_df.groupBy("word").agg(min_count.alias("approx_freq"))
        return estimates_df.withColumn("total_words", total)

    def _cells(self) -> Column:
        """Explode a word into its counter indexes; sketch row r starts at ``r * width``."""
        cells = [
            F.pmod(F.xxhash64(F.lit(row), "word"), F.lit(self.width)) + row * self.width
            for row in range(self.depth)
        ]
        return F.explode(F.array(*cells))
