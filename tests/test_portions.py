"""Tests that aggregations, sorts and joins bound partition size on large inputs and stay correct."""

import re
from collections import Counter

import pytest

from plotlex import settings
from plotlex.models import years
from plotlex.operators import postings, skew
from plotlex.operators.counts import term_frequencies
from plotlex.plans import file_jobs
from plotlex.sources import paths
from plotlex.sources.tables import Tables, write_table
from tests import odd_tables
from tests.compare import collect_rows, collect_sorted_rows
from tests.test_plans import get_executed_plan

# Synthetic plots: one hot movie (id 99) with many plots, and 40 movies with two short plots each.
PLOTS = [
    (n, n % 40 if n < 80 else 99, f"the w{n % 40} x{n % 7} the y{n}", None)
    for n in range(200)
]
TERM_COUNTER = Counter(
    (word, movie_id) for _, movie_id, text, _ in PLOTS for word in text.split()
)
EXPECTED_COUNTS = sorted((*key, tf) for key, tf in TERM_COUNTER.items())


@pytest.fixture(scope="module")
def n_tasks(spark) -> int:
    return spark.sparkContext.defaultParallelism + 2


@pytest.fixture(scope="module")
def plots(spark, n_tasks, tmp_path_factory):
    """Return the plots in a session whose chunk size splits them into ``2 * n_tasks`` chunks."""
    tables_dir = odd_tables.write_all_tables(
        tmp_path_factory.mktemp("portions"), {"plots": PLOTS}
    )
    tables = Tables(spark.newSession(), tables_dir)
    chunk_bytes = paths.get_size_bytes(spark, tables.path("plots")) // (2 * n_tasks)
    tables.spark.conf.set(settings.CHUNK_BYTES.key, chunk_bytes)
    return tables.scan("plots")


@pytest.mark.parametrize("listed", [0, 1000])
def test_term_counts_are_shuffled_only_for_hot_movies(plots, monkeypatch, listed):
    monkeypatch.setattr(skew, "_LISTED_HOT_KEYS", listed)
    assert "partitioning(word" not in get_executed_plan(
        term_frequencies(plots.filter("movie_id < 99"))
    )
    assert "partitioning(word" in get_executed_plan(term_frequencies(plots))
    assert collect_sorted_rows(term_frequencies(plots)) == EXPECTED_COUNTS


@pytest.mark.parametrize("movie", [1, 99])
def test_plots_with_null_movie_id_form_one_group(plots, movie):
    counts = term_frequencies(plots.replace(movie, None, "movie_id"))
    assert collect_sorted_rows(counts.fillna(movie)) == EXPECTED_COUNTS


def get_shuffle_task_count(shuffle_pattern: str, df) -> int:
    """Return the partition count of the matching shuffle, or 0 if Spark may coalesce it."""
    match = re.search(
        rf"{shuffle_pattern}, (\d+)\), REPARTITION_BY_NUM", get_executed_plan(df)
    )
    return int(match[1]) if match else 0


def expected_posting_lists() -> list[tuple[str, int, str]]:
    postings_by_word = {}
    for word, movie_id, tf in EXPECTED_COUNTS:
        postings_by_word.setdefault(word, []).append(f"{movie_id},{tf}")
    return [
        (word, len(entries), " ".join(entries))
        for word, entries in postings_by_word.items()
    ]


def test_posting_block_partitions_scale_with_input_size(plots, n_tasks):
    blocks = postings.posting_blocks(term_frequencies(plots))
    assert (
        get_shuffle_task_count(r"hashpartitioning\(word#\w+, block#\w+", blocks)
        >= n_tasks
    )
    assert collect_sorted_rows(blocks.drop("block")) == expected_posting_lists()


def test_posting_list_partitions_scale_with_input_size(plots, n_tasks):
    posting_lists = postings.collect_postings(term_frequencies(plots))
    assert (
        get_shuffle_task_count(r"hashpartitioning\(word#\w+", posting_lists) >= n_tasks
    )
    assert collect_sorted_rows(posting_lists) == expected_posting_lists()


def test_index_sort_partitions_scale_with_input_size(plots, n_tasks):
    lines = file_jobs.INVERTED_INDEX.compute(plots).orderBy("word")
    assert get_shuffle_task_count(r"rangepartitioning\(word#[^,]+", lines) >= n_tasks
    assert get_executed_plan(lines).count("Exchange rangepartitioning") == 1
    assert collect_rows(lines) == [
        (word, entries) for word, _, entries in expected_posting_lists()
    ]


def test_table_sort_partitions_scale_with_input_size(
    plots, n_tasks, monkeypatch, tmp_path
):
    monkeypatch.setattr(paths, "FEW_FILES", 2)
    written_df = write_table(
        term_frequencies(plots), str(tmp_path), order=["word", "movie_id"]
    )
    assert len(list(tmp_path.glob("part-*"))) >= n_tasks
    assert (
        get_shuffle_task_count(
            r"rangepartitioning\(word#[^,]+, movie_id#[^,]+", written_df
        )
        >= n_tasks
    )
    assert collect_rows(written_df) == EXPECTED_COUNTS


def test_title_cast_join_partitions_scale_with_input_size(plots, n_tasks):
    plot_texts = plots.select("plot_id", "text")
    lines = file_jobs.TITLE_CAST_JOIN.compute(plot_texts, plot_texts).orderBy("id")
    assert get_shuffle_task_count(r"rangepartitioning\(id#[^,]+", lines) >= n_tasks
    assert collect_rows(lines) == [(n, f"{text},{text}") for n, _, text, _ in PLOTS]


def test_year_model_joins_counts_without_sorting(
    frame, large_scale, monkeypatch, tmp_path
):
    plans = []

    def spy_salted_join(*args, **kwargs):
        joined = skew.salted_join(*args, **kwargs)
        plans.append(get_executed_plan(joined))
        return joined

    monkeypatch.setattr(years, "salted_join", spy_salted_join)
    counts = frame(
        EXPECTED_COUNTS, "word string, movie_id bigint, tf bigint", large_scale
    )
    movies = frame(
        [(n, None, 1950 + n, None) for n in range(40)], "movies", large_scale
    )
    estimates = years.estimate_years(counts, movies, str(tmp_path))
    assert [row[0] for row in collect_sorted_rows(estimates)] == [*range(0, 40, 5), 99]
    assert len(plans) == 4 and not any("Sort" in plan for plan in plans)
