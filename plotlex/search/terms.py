"""Search query parsing, using the same tokenization as the plots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.functions import text
from plotlex.operators.tokens import word_rows


def parse_searches(searches: DataFrame) -> DataFrame:
    """Return ``(search_id, phrase, wanted, unwanted, anchor)`` for searches with at least one word.

    ``phrase`` holds the words in order; ``wanted`` and ``unwanted`` hold the deduplicated required
    and excluded terms. ``anchor`` is the longest required term, which is likely to be rare. Joining
    on it first keeps a search for "the ..." from making every plot a candidate.
    """
    phrase = text.words("terms")
    excluded_terms = text.words(F.coalesce("without_terms", F.lit("")))
    return searches.filter(text.has_words("terms")).select(
        "search_id",
        phrase.alias("phrase"),
        F.array_distinct(phrase).alias("wanted"),
        F.array_distinct(excluded_terms).alias("unwanted"),
        text.longest(phrase).alias("anchor"),
    )


def get_search_terms(
    searches: DataFrame, *keep_cols: str, stop_words: DataFrame | None = None
) -> DataFrame:
    """Tokenize the terms of all searches into distinct ``(*keep_cols, word)`` rows."""
    return word_rows(
        searches, *keep_cols, stop_words=stop_words, column="terms"
    ).distinct()
