"""Tests comparing search results with brute force, using small alphabets to force near matches."""

import random
from collections import Counter

import pytest

from plotlex.search import positional, suggest
from tests import plain
from tests.compare import collect_sorted_rows

rng = random.Random(5)
TEXTS = [
    " ".join(rng.choices("abcdef", [9, 6, 3, 1, 1, 1], k=n)) for n in range(0, 120, 3)
]
SEARCHES = [(n, " ".join(rng.choices("abcdef", k=n % 6)), None) for n in range(60)]


def test_phrase_search_counts_overlapping_matches(frame):
    expected = []
    for search_id, terms, _ in SEARCHES:
        for plot_id, words in enumerate(map(plain.words, TEXTS)):
            phrase = plain.words(terms)
            starts = [
                i + 1 for i in range(len(words)) if words[i : i + len(phrase)] == phrase
            ]
            if phrase and starts:
                expected.append((search_id, plot_id, plot_id, len(starts), starts[0]))
    plots = frame(plain.make_plot_rows(TEXTS), "plots")
    matches = positional.match_phrases(frame(SEARCHES, "saved_searches"), plots)
    assert collect_sorted_rows(matches) == expected


@pytest.mark.parametrize("max_span", [2, 5, 20])
def test_proximity_search_returns_shortest_then_earliest_window(frame, max_span):
    expected = []
    for search_id, terms, _ in SEARCHES:
        query_terms = set(plain.words(terms))
        for plot_id, words in enumerate(map(plain.words, TEXTS)):
            windows = (
                (span, start + 1)
                for span in range(2, max_span + 1)
                for start in range(len(words) - span + 1)
                if query_terms <= set(words[start : start + span])
            )
            if len(query_terms) > 1 and (best_window := next(windows, None)):
                expected.append((search_id, plot_id, *best_window))
    plots = frame(plain.make_plot_rows(TEXTS), "plots")
    matches = positional.match_proximity(
        frame(SEARCHES, "saved_searches"), plots, max_span
    )
    assert collect_sorted_rows(matches) == expected


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_spelling_suggestions_include_all_words_within_edit_distance(
    frame, max_distance
):
    word_rng = random.Random(max_distance)
    words = [
        "".join(word_rng.choices("aéè😀", k=word_rng.randint(1, 9))) for _ in range(900)
    ]
    vocabulary = Counter(words[:700])
    query_words = {*words[700:], "z", "zz", "az"}
    expected = sorted(
        (word, candidate, distance)
        for word in query_words - set(vocabulary)
        for candidate in vocabulary
        if (distance := edit_distance(word, candidate)) <= max_distance
    )
    suggestions = suggest.suggest_corrections(
        frame([(word,) for word in query_words], "word string"),
        frame(vocabulary.items(), "word string, freq bigint"),
        max_distance,
        per_word=len(vocabulary),
    )
    assert (
        collect_sorted_rows(
            suggestions.select("unknown_word", "suggestion", "distance")
        )
        == expected
    )
