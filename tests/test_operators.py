"""Tests for ranking, grouping, posting lists and skew handling on data with a dominant key."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from plotlex.concurrency import run_concurrently
from plotlex.operators import groups, postings, ranking, skew, tiles
from plotlex.operators.counts import term_frequencies, word_frequencies
from plotlex.sources.scratch import materialize
from tests.compare import collect_rows, collect_sorted_rows
from tests.odd_tables import ROWS

SKEWED_ROWS = [
    (key, n) for n, key in enumerate(["hot"] * 400 + [None] * 100 + list("abcdefg") * 3)
]


def test_running_totals_accumulate_across_partitions(spark, frame):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = frame(
        random.Random(1).sample(SKEWED_ROWS, len(SKEWED_ROWS)),
        "key string, n int",
        session,
    )
    totals = ranking.running_totals(
        df, [F.desc("n")], {"total": F.col("n")}, by=["key"]
    )
    expected = {}
    for _, group in groupby(
        sorted(SKEWED_ROWS, key=lambda r: (str(r[0]), -r[1])), lambda r: r[0]
    ):
        numbers = [n for _, n in group]
        expected |= zip(numbers, accumulate(numbers))
    assert {row.n: row.total for row in totals.collect()} == expected
    numbered = ranking.number_rows(df, ["n"], "number", start=0)
    assert collect_sorted_rows(numbered.select("n", "number")) == [
        (n, n) for _, n in SKEWED_ROWS
    ]


def test_strings_sort_in_byte_order(frame):
    keys = ["9", "10", "Z", "a", "é", "😀", "Ａ", ""]
    sorted_df = ranking.sort_by_key(
        frame([(key,) for key in keys], "key string"), "key"
    )
    assert [row.key for row in sorted_df.collect()] == sorted(keys, key=str.encode)


def test_hot_keys_are_ordered_by_descending_frequency(frame, large_scale):
    assert skew.find_hot_keys(
        frame(SKEWED_ROWS, "key string, n int", large_scale), "key"
    ) == ["hot", None]


def test_weighted_hot_keys_are_detected_in_small_input(frame):
    df = materialize(
        frame([("heavy", 10**9), ("light", 1)], "key string, weight bigint")
    )
    assert skew.find_hot_keys(df, "key", "weight") == ["heavy"]
    assert skew.find_hot_keys(df, "key", 10**9) == ["heavy", "light"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(frame, large_scale, how):
    df = frame(SKEWED_ROWS, "key string, n int", large_scale)
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)]
    lookup = frame(lookup_rows, "key string, fact int", large_scale)
    salted = skew.salted_join(df, lookup, "key", how, spread_by="n")
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        df.join(lookup, "key", how)
    )


def test_salted_join_rejects_full_outer_join(frame):
    df = frame(SKEWED_ROWS, "key string, n int")
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(df, df, "key", "full", spread_by="n")


def max_partition_share(df) -> float:
    partition_sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_salted_join_distributes_hot_key_across_partitions(frame, large_scale):
    df = frame(SKEWED_ROWS, "key string, n int", large_scale)
    lookup = frame([("hot", 1)], "key string, fact int", large_scale)
    assert max_partition_share(df.join(lookup, "key")) == 1
    assert max_partition_share(skew.salted_join(df, lookup, "key", spread_by="n")) < 0.6


def test_salted_join_distributes_many_hot_keys(large_scale):
    df = large_scale.range(1_500 * 20).selectExpr("id % 1500 AS key", "id")
    lookup = large_scale.range(1_500).toDF("key")
    joined = skew.salted_join(df, lookup, "key", spread_by="id")
    key_partitions = collect_rows(joined.select("key", F.spark_partition_id()))
    assert (
        len(key_partitions) == 30_000
        and min(Counter(key for key, _ in set(key_partitions)).values()) > 1
    )


def test_tiled_join_matches_regular_join_and_balances_partitions(frame, large_scale):
    left = frame(SKEWED_ROWS[340:], "key string, n int", large_scale)
    right = frame(SKEWED_ROWS[370:], "key string, m int", large_scale)
    tiled = tiles.tiled_join(left, right, ["key"], "n", "m")
    assert collect_sorted_rows(tiled) == collect_sorted_rows(left.join(right, "key"))
    assert max_partition_share(tiled) < 0.5


def test_tiling_replicates_only_the_small_side(frame):
    left = frame(SKEWED_ROWS, "key string, n int")
    right = frame([("hot", 1)], "key string, m int")
    tiled_left, tiled_right = tiles.assign_tiles(
        left, right, ["key"], "n", "m", side=10
    )
    assert (tiled_left.count(), tiled_right.count()) == (len(SKEWED_ROWS), 40)


def test_tiling_handles_many_hot_keys(spark):
    df = spark.range(1_500 * 4).selectExpr("id % 1500 AS key", "id")
    left, _ = tiles.assign_tiles(df, df, ["key"], "id", "id", side=2)
    assert left.select("key", "_column").distinct().count() == 1_500 * 2


def test_group_totals_are_joined_to_every_row_of_hot_key(frame, large_scale):
    df = frame(SKEWED_ROWS[:400], "key string, n int", large_scale)
    with_totals = skew.with_group_totals(
        df, "key", F.sum("n").alias("total"), spread_by="n"
    )
    assert collect_sorted_rows(with_totals) == [
        ("hot", n, sum(range(400))) for n in range(400)
    ]


def test_cogroup_preserves_all_keys_without_fan_out(frame):
    left = frame([(1, "B"), (1, "A"), (2, None), (3, "only")], "k int, v string")
    right = frame(
        [(1, "x"), (1, ""), (1, "x"), (1, "xy"), (None, "lost")], "k int, v string"
    )
    assert collect_sorted_rows(groups.cogroup(left, right)) == [
        (None, [], ["lost"]),
        (1, ["A", "B"], ["", "x", "x", "xy"]),
        (2, [], []),
        (3, ["only"], []),
    ]


def test_heavily_duplicated_values_are_numbered_without_gaps(spark, frame):
    duplicates = spark.range(120_001).select(F.lit("k"), F.lit("same"))
    others = frame([("k", "zed"), ("k", "abe")], "k string, v string")
    numbered = groups.number_within_group(
        groups.tagged_union(others, duplicates.union(others))
    )
    summary = numbered.groupBy("tag", "val").agg(
        F.min("pos"), F.max("pos"), F.count("*"), F.count_distinct("pos")
    )
    assert collect_sorted_rows(summary) == [
        (1, "abe", 1, 1, 1, 1),
        (1, "zed", 2, 2, 1, 1),
        (2, "abe", 3, 3, 1, 1),
        (2, "same", 4, 120_004, 120_001, 120_001),
        (2, "zed", 120_005, 120_005, 1, 1),
    ]


def test_all_index_representations_have_the_same_postings(frame):
    plots = frame(ROWS["plots"], "plots")
    counts = term_frequencies(plots)
    posting_lists = postings.collect_postings(counts)
    blocks = postings.posting_blocks(counts, width=7)
    assert collect_sorted_rows(
        postings.expand_postings(posting_lists)
    ) == collect_sorted_rows(counts)
    concatenated = [
        (word, " ".join(block[3] for block in group))
        for word, group in groupby(collect_sorted_rows(blocks), lambda block: block[0])
    ]
    assert concatenated == collect_sorted_rows(posting_lists.select("word", "postings"))
    assert collect_sorted_rows(counts.groupBy("word").sum("tf")) == collect_sorted_rows(
        word_frequencies(plots)
    )


def test_very_long_plot_is_fully_indexed(frame):
    plot = (1, 1, " ".join(f"w{n % 50_000}" for n in range(200_000)), None)
    index = postings.positional_index(frame([plot], "plots").repartition(1))
    last_word_row = index.filter(F.col("word") == "w49999").first()
    assert last_word_row.positions == [50_000, 100_000, 150_000, 200_000]
    assert collect_rows(index.agg(F.count("*"), F.sum("tf"))) == [(50_000, 200_000)]


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
