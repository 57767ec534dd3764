"""Tests for text tokenization and numeric bucketing."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plotlex.functions import text
from plotlex.functions.dates import decade_of
from plotlex.functions.numbers import floor_div
from plotlex.operators import counts, tokens
from tests import plain
from tests.compare import collect_rows, collect_sorted_rows

EDGE_CASE_CHARS = " \t\n\r\f\v,.-'!\\\"aAbÉΣσİß😀\u00a0\u0085\u2028\u2011\u0301\x00"
TEXTS_STRATEGY = st.lists(
    st.none() | st.text(EDGE_CASE_CHARS, max_size=25), min_size=20, max_size=40
)


@settings(max_examples=10, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_python_reference(frame, texts):
    tokenized_df = frame([(value,) for value in texts], "text string").select(
        text.pieces("text"),
        text.piece_count("text"),
        text.words("text"),
        text.has_words("text"),
    )
    for value, (raw_tokens, token_count, words, has_words) in zip(
        texts, tokenized_df.collect(), strict=True
    ):
        assert (raw_tokens or []) == plain.pieces(value)
        assert token_count == len(plain.pieces(value))
        assert (words or []) == plain.words(value)
        assert bool(has_words) == bool(plain.words(value))


@settings(max_examples=5, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_stepwise_tokenization_matches_fused_operator(frame, texts):
    docs_df = frame(list(enumerate(texts)), "id int, text string")
    stepwise_df = tokens.fold_case(
        tokens.tokenize(tokens.normalize_punctuation(docs_df))
    )
    assert collect_rows(stepwise_df) == collect_rows(tokens.word_rows(docs_df, "id"))


def test_final_sigma_is_lowercased_per_word(frame):
    words_df = tokens.word_rows(frame([("ΟΔΟΣ.ΣΟΦΙΑ",)], "text string"))
    assert collect_rows(words_df) == [("οδος",), ("σοφια",)]


def test_punctuation_only_text_has_raw_tokens_but_no_words(frame):
    docs_df = frame([("... - ,",)], "text string")
    assert collect_rows(counts.total_words(docs_df)) == [(3,)]
    assert collect_rows(counts.word_frequencies(docs_df)) == []


def test_normalize_punctuation_accepts_arbitrary_separators(frame):
    docs_df = frame([("a]b^c\\d-e",)], "text string")
    assert collect_rows(tokens.normalize_punctuation(docs_df, "]^\\")) == [
        ("a b c d-e",)
    ]
    assert collect_rows(tokens.normalize_punctuation(docs_df, "")) == collect_rows(
        docs_df
    )


def test_stop_words_match_exactly_and_remove_all_occurrences(frame):
    docs_df = frame([("The cat the day, well-known",)], "text string")
    stop_words_df = frame(
        [("the",), ("the",), ("Cat",), ("day ",), ("well-known",), (None,)],
        "word string",
    )
    filtered_df = tokens.word_rows(docs_df, stop_words=stop_words_df)
    assert collect_sorted_rows(filtered_df) == [
        ("cat",),
        ("day",),
        ("known",),
        ("well",),
    ]


def test_bucketing_uses_exact_floor_division(frame):
    values = [-(2**63), -10_001, -10_000, -1, 0, 9_999, 10_000, 2**63 - 1]
    buckets_df = frame([(n,) for n in values], "n bigint").select(
        floor_div(F.col("n"), 10_000)
    )
    assert collect_rows(buckets_df) == [(n // 10_000,) for n in values]
    decades_df = frame([(-5,), (1999,), (2000,)], "year int").select(
        decade_of(F.col("year"))
    )
    assert collect_rows(decades_df) == [(-10,), (1990,), (2000,)]
