"""Tests that jobs minimize shuffles and give the same results when split into blocks and chunks."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.models.topics import learn_topics
from plotlex.network.pagerank import _CostarAggregator
from plotlex.operators import counts, phrases, postings
from plotlex.operators.tokens import word_rows
from plotlex.plans.stores import IndexStore
from plotlex.queries import all_queries
from plotlex.reports import cast
from plotlex.reports.movies import genre_decade_summary
from plotlex.reports.vocabulary import compute_trends_by_decade
from plotlex.sources import lines, paths, scratch
from plotlex.sources.scratch import CachedJoinTable, working_tables
from plotlex.sources.tables import Tables
from tests import plain
from tests.compare import collect_sorted_rows
from tests.odd_tables import ROWS
from tests.test_plans import get_executed_plan

COUNTS_SCHEMA = "word string, movie_id bigint, tf bigint"


def test_costars_sharing_one_movie_are_aggregated_without_pairwise_edges(frame):
    # Actors form a 10x10 grid in which each row and each column is the cast of one movie.
    credits = [
        (movie_id, None, n, None)
        for n in range(100)
        for movie_id in (n // 10, 10 + n % 10)
    ]
    with working_tables() as temp_tables:
        costars = _CostarAggregator(frame(credits, "credits"))
        degrees = costars.with_sum(costars.actors.rows, F.lit(1), "n")
        assert [row.n for row in degrees.collect()] == [18] * 100
        assert [
            table.count for table in temp_tables if isinstance(table, CachedJoinTable)
        ] == [200, 200, 0]


@pytest.fixture(scope="module")
def portioned(spark, odd_dir) -> Tables:
    """Return the edge-case tables in a session configured to split the plots into six chunks."""
    tables = Tables(spark.newSession(), odd_dir)
    chunk_bytes = paths.get_size_bytes(spark, tables.path("plots")) // 6
    tables.spark.conf.set(settings.CHUNK_BYTES.key, chunk_bytes)
    return tables


def test_phrases_are_shuffled_once(portioned):
    plan = get_executed_plan(phrases.phrase_frequencies(portioned.scan("plots")))
    assert plan.count("Exchange hashpartitioning(phrase") == 1


def test_phrases_are_sorted_by_length_instead_of_hash_aggregated_by_movie(portioned):
    plan = get_executed_plan(phrases.phrase_frequencies(portioned.scan("plots")))
    _, count_stage, _ = plan.split("Exchange ")
    assert re.search(
        r"Sort \[(_w0)#.*octet_length\(phrase.* AS \1#", count_stage, re.DOTALL
    )
    assert count_stage.count("HashAggregate") == 1


@pytest.mark.parametrize("hot", [[], [1], [1, None], list(range(65))], ids=len)
@pytest.mark.parametrize("unused", ["added_at", "plot_id"])
def test_phrase_frequencies_handle_nulls_and_duplicate_plots(
    frame, monkeypatch, hot, unused
):
    monkeypatch.setattr(phrases, "hot_movies", lambda _: hot)
    # Synthetic plots. A null movie_id counts toward a phrase's frequency but not its movie count.
    rows = [(1, 1, "a b, A b"), (1, 1, "a b, A b"), (2, 1, "a-b"), (3, 2, "a b É é é")]
    rows += [
        (4, None, "a b x y x y"),
        (None, 3, "a b"),
        (5, 4, None),
        (6, 4, ""),
        (7, 4, "a"),
    ]
    plots = frame([(*row, None) for row in rows], "plots").drop(unused)
    assert collect_sorted_rows(phrases.phrase_frequencies(plots)) == [
        ("a b", 2, 8, 3),
        ("a b a", 3, 2, 1),
        ("b a", 2, 2, 1),
        ("b a b", 3, 2, 1),
        ("x y", 2, 2, 0),
        ("é é", 2, 2, 1),
    ]


def test_duplicate_texts_of_hot_movie_are_sorted_in_multiple_partitions(spark, frame):
    def spy_word_rows(repartitioned_df, *keep_cols):
        n_partitions = (
            repartitioned_df.select(F.spark_partition_id()).distinct().count()
        )
        assert n_partitions > spark.sparkContext.defaultParallelism // 2
        return word_rows(repartitioned_df, *keep_cols)

    plots = frame([(n, 1, "a b a", None) for n in range(500)], "plots")
    word_counts = counts.count_with_movies(
        plots, spy_word_rows, ["word"], [1], order=F.length("word")
    )
    assert collect_sorted_rows(word_counts) == [("a", 1000, 1), ("b", 500, 1)]


@pytest.mark.parametrize("n_hot", [0, 2, 64, 65])
def test_movie_split_across_partitions_is_counted_once(frame, n_hot):
    plots = frame([(n, n % 70, f"a a b{n // 70}", None) for n in range(140)], "plots")
    word_counts = counts.count_with_movies(
        plots, word_rows, ["word"], list(range(n_hot))
    )
    assert collect_sorted_rows(word_counts) == [
        ("a", 280, 70),
        ("b0", 70, 70),
        ("b1", 70, 70),
    ]


def test_top_words_by_actor_packs_small_movies_and_uses_candidates_for_large_ones(
    frame, monkeypatch
):
    monkeypatch.setattr(cast, "_PACKED_WORDS", 2)
    count_rows = [
        ("a", 1, 2),
        ("b", 1, 2),
        ("b", 2, 1),
        ("a", 3, 2),
        ("c", 3, 3),
        ("d", 3, 1),
    ]
    credit_rows = [
        (1, None, 7, None),
        (2, None, 7, None),
        (1, None, 8, None),
        (3, None, 8, None),
    ]
    top_words = cast.get_top_words_by_actor(
        frame(credit_rows, "credits"), frame(count_rows, COUNTS_SCHEMA), per_actor=1
    )
    assert collect_sorted_rows(top_words) == [(7, 1, "b", 3), (8, 1, "a", 4)]
    plan = get_executed_plan(top_words)
    assert "Exchange" not in plan[: plan.index("explode(split(words")]


def test_credits_are_repartitioned_by_actor_before_genre_decade_expansion(portioned):
    plan = get_executed_plan(
        genre_decade_summary(*map(portioned.scan, ["movies", "credits", "plots"]))
    )
    assert not re.search(r"hashpartitioning\(genre#\d+, decade#\d+, actor_id", plan)
    assert re.search(r"hashpartitioning\(actor_id#\w+, \d+\), REPARTITION_BY_NUM", plan)


def test_decade_trends_shuffle_words_once(portioned, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        scratch, "materialize", lambda df: materialized.append(df) or df
    )
    compute_trends_by_decade(portioned.scan("plots"), portioned.scan("movies"))
    assert (
        get_executed_plan(materialized[0]).count("Exchange hashpartitioning(word") == 1
    )


def test_fielded_index_repartitions_large_input(spark, portioned):
    table_names = ["movies", "credits", "plots"]
    index = postings.fielded_index(*map(portioned.scan, table_names))
    assert re.search(r"hashpartitioning\(movie_id#\w+, text#", get_executed_plan(index))
    expected = postings.fielded_index(
        *map(Tables(spark, portioned.folder).scan, table_names)
    )
    assert collect_sorted_rows(index) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "name",
    [
        "index_from_saved_counts",
        "inverted_index",
        "collect_postings",
        "stream_inverted_index",
        "term_frequency",
        "inverted_index_blocks",
        "run_all_jobs",
    ],
)
def test_term_count_partitions_scale_with_input_size(spark, odd_dir, monkeypatch, name):
    session, partition_counts = spark.newSession(), []
    session.conf.set(settings.CHUNK_BYTES.key, 2)

    def record_partitions_and_abort(tokens, *document_cols):
        partition_counts.append(tokens.rdd.getNumPartitions())
        raise RuntimeError("seen enough")

    monkeypatch.setattr(counts, "count_by_document", record_partitions_and_abort)
    with pytest.raises(Exception, match="seen enough"):
        all_queries()[name].run(session, odd_dir)
    assert partition_counts[0] > spark.sparkContext.defaultParallelism


def test_repartitioned_term_counts_round_trip_through_text_files(portioned, tmp_path):
    term_counts = counts.term_frequencies(portioned.scan("plots"))
    assert re.search(
        r"hashpartitioning\(movie_id#\w+, text#", get_executed_plan(term_counts)
    )
    lines.write_lines(term_counts, str(tmp_path))
    expected = plain.count_words_by_movie(ROWS["plots"])
    assert collect_sorted_rows(
        lines.read_counts(portioned.spark, str(tmp_path), per_movie=True)
    ) == sorted(
        (word, movie_id, tf)
        for movie_id, word_counts in expected.items()
        for word, tf in word_counts.items()
    )


def test_cooccurrences_repartition_large_input(spark, portioned):
    table_names = ["plots", "stop_words"]
    pairs = phrases.cooccurrences(*map(portioned.scan, table_names))
    assert "Exchange hashpartitioning(plot_id" in get_executed_plan(pairs)
    expected = phrases.cooccurrences(
        *map(Tables(spark, portioned.folder).scan, table_names)
    )
    assert collect_sorted_rows(pairs) == collect_sorted_rows(expected)


def test_index_deltas_are_aggregated_in_the_postings_shuffle(spark, frame, tmp_path):
    index = IndexStore(spark, str(tmp_path))
    index.table.commit(frame([("a", 1, 2), ("a", 2, 1), ("b", 1, 1)], COUNTS_SCHEMA), 0)
    index.table.commit(frame([("a", 1, 3), ("b", 1, -1)], COUNTS_SCHEMA), 1)
    assert collect_sorted_rows(index.postings()) == [("a", 2, "1,5 2,1")]
    assert get_executed_plan(index.blocks()).count("Exchange hashpartitioning") == 1
