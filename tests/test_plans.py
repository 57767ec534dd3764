"""Tests for the physical plan properties that determine how the jobs scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from plotlex.operators import groups, postings
from plotlex.operators.counts import word_frequencies
from plotlex.queries import all_queries
from plotlex.search import positional


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "sort_by_frequency",
        "collect_postings",
        "phrase_freq",
        "word_cooccurrence",
        "search_boolean",
        "search_genre_facets",
        "search_phrase",
        "search_proximity",
        "prefix_completions",
    ],
)
def test_query_scans_text_once_and_runs_in_parallel_in_the_jvm(spark, sample, name):
    plan = get_executed_plan(all_queries()[name].run(spark, sample.folder))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\btext#", plan)) == 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_word_count_filters_stop_words_and_preaggregates_before_single_shuffle(sample):
    plan = get_executed_plan(
        word_frequencies(sample.scan("plots"), stop_words=sample["stop_words"])
    )
    assert re.search(
        "Exchange hashpartitioning.*partial_count.*BroadcastHashJoin", plan, re.DOTALL
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<text:string>" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, sample):
    plan = get_executed_plan(
        all_queries()["prefix_completions"].run(spark, sample.folder)
    )
    assert re.search(r"hashpartitioning\(prefix.*\n.*WindowGroupLimit.*Partial", plan)


def test_per_plot_operations_do_not_shuffle_plots(sample):
    plots = sample.scan("plots")
    assert "Exchange" not in get_executed_plan(postings.positional_index(plots))
    plan = get_executed_plan(
        positional.build_concordance(
            sample["saved_searches"], plots, sample["stop_words"]
        )
    )
    assert "Exchange" not in plan[: plan.index("FileScan parquet [plot_id")]


def test_sorted_title_cast_join_uses_two_shuffles(sample):
    titles = sample["movies"].select("movie_id", "title")
    tagged = groups.tagged_union(titles, sample["credits"].select("movie_id", "actor"))
    plan = get_executed_plan(groups.concat_by_key(tagged, by_range=True).orderBy("id"))
    assert len(re.findall(r"\bExchange ", plan)) == 2
