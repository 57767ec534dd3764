"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from plotlex.operators import sketches
from plotlex.queries import estimates
from tests import plain
from tests.compare import collect_rows, collect_sorted_rows, read_table_rows
from tests.odd_tables import START_TIME


@pytest.fixture(params=["sample", "odd"])
def setup(request, spark, large_scale, data_dir, odd_dir):
    return (
        (large_scale, odd_dir)
        if request.param == "odd"
        else (spark, str(data_dir / "sf0.1"))
    )


def test_approx_vocabulary_size_is_within_error_bounds(setup):
    words_by_day = defaultdict(list)
    for _, _, text, added_at in read_table_rows(setup[1], "plots"):
        if added_at and plain.words(text):
            words_by_day[added_at.date()] += plain.words(text)
    rows = collect_sorted_rows(estimates.approx_vocabulary_size(*setup))
    assert [row[:2] for row in rows] == [
        (day, len(words_by_day[day])) for day in sorted(words_by_day)
    ]
    seen = set()
    for day, _, *estimated_sizes in rows:
        seen.update(words_by_day[day])
        assert estimated_sizes == pytest.approx(
            [len(set(words_by_day[day])), len(seen)], rel=0.05, abs=2
        )


def test_approx_frequent_words_are_within_error_bounds(setup):
    stop_words = {word for (word,) in read_table_rows(setup[1], "stop_words")}
    texts = [plot[2] for plot in read_table_rows(setup[1], "plots")]
    exact_counts = Counter(
        word for text in texts for word in plain.words(text) if word not in stop_words
    )
    total = exact_counts.total()
    rows = collect_rows(estimates.approx_frequent_words(*setup))
    returned_words = [word for word, _, _ in rows]
    assert len(returned_words) == len(set(returned_words))
    assert {word for word, n in exact_counts.items() if n >= total / 2_000} <= set(
        returned_words
    )
    for word, estimate, total_words in rows:
        assert total_words == total
        assert exact_counts[word] >= total / 4_000
        assert abs(estimate - exact_counts[word]) <= total / 10_000


def test_approx_word_lookup_is_within_error_bounds(setup):
    exact_counts = Counter(
        word
        for plot in read_table_rows(setup[1], "plots")
        for word in plain.words(plot[2])
    )
    query_words = {
        word
        for row in read_table_rows(setup[1], "saved_searches")
        for word in plain.words(row[1])
    }
    rows = collect_sorted_rows(estimates.approx_word_lookup(*setup))
    assert [(word, total) for word, _, total in rows] == [
        (w, exact_counts.total()) for w in sorted(query_words)
    ]
    overcounts = [estimate - exact_counts[word] for word, estimate, _ in rows]
    assert min(overcounts) >= 0
    assert sum(
        error <= exact_counts.total() / 100_000 for error in overcounts
    ) >= 0.99 * len(rows)


def test_count_min_sketch_stays_bounded_and_never_undercounts_with_collisions(frame):
    tokens = frame([(f"w{n % 500}",) for n in range(2_000)], "word string")
    sketch = sketches.CountMinSketch(depth=2, width=16)
    counters = sketch.summarize(tokens)
    assert counters.count() <= 32
    assert all(
        row.approx_freq >= 4 for row in sketch.estimate(counters, tokens).collect()
    )


def test_vocabulary_size_can_be_estimated_for_any_date_range(frame):
    plots = [
        (day, 1, f"always day{day}", START_TIME.replace(day=day))
        for day in range(1, 11)
    ]
    daily_sketches = sketches.daily_vocabulary_sketches(frame(plots, "plots"))
    assert collect_rows(
        sketches.vocabulary_between(daily_sketches, date(2024, 1, 3), date(2024, 1, 5))
    ) == [(4,)]
    assert collect_rows(
        sketches.vocabulary_between(daily_sketches, date(2025, 1, 1), date(2025, 1, 2))
    ) == [(0,)]
