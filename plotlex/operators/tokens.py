"""Tokenization of documents into one row per token, without shuffling the document text.

Stop word lists are joined without a broadcast hint. Spark broadcasts a list below its size
threshold, which covers any realistic list, and falls back to a shuffle for larger ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.functions import text


def normalize_punctuation(
    docs: DataFrame, separators: str = text.PUNCTUATION, column: str = "text"
) -> DataFrame:
    """Replace each separator with a space, leaving all other punctuation in place."""
    if not separators:
        return docs
    return docs.withColumn(column, text.replace_with_spaces(column, separators))


def tokenize(docs: DataFrame, column: str = "text") -> DataFrame:
    """Split on whitespace into one row per token, replacing the text column with ``word``."""
    return docs.withColumn("word", F.explode(text.pieces(column))).drop(column)


def fold_case(tokens: DataFrame, column: str = "word") -> DataFrame:
    """Lowercase every token."""
    return tokens.withColumn(column, F.lower(column))


def remove_stop_words(
    tokens: DataFrame, stop_words: DataFrame, column: str = "word"
) -> DataFrame:
    """Drop rows whose token exactly matches a stop word."""
    stop_entries_df = stop_words.select(F.col("word").alias("stop_entry"))
    return tokens.join(
        stop_entries_df, F.col(column) == F.col("stop_entry"), "left_anti"
    )


def mark_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add an ``is_stop`` flag. Stop words are deduplicated so the join does not duplicate rows."""
    stop_entries_df = stop_words.select(F.col("word").alias("stop_entry")).distinct()
    joined_df = tokens.join(
        stop_entries_df, F.col("word") == F.col("stop_entry"), "left"
    )
    return joined_df.select(
        *tokens.columns, F.col("stop_entry").isNotNull().alias("is_stop")
    )


def word_rows(
    docs: DataFrame,
    *keep: str,
    stop_words: DataFrame | None = None,
    column: str = "text"
) -> DataFrame:
    """Return one row per word occurrence, retaining the ``keep`` columns.

    Combines :func:`normalize_punctuation`, :func:`tokenize` and :func:`fold_case` in one step.
    """
    words_df = docs.select(*keep, F.explode(text.words(column)).alias("word"))
    return words_df if stop_words is None else remove_stop_words(words_df, stop_words)


def explode_words_with_position(
    docs: DataFrame, *keep: str, column: str = "text"
) -> DataFrame:
    """Return one row per word occurrence with its 1-based ``pos`` and the full ``words`` array.

    Within a stage ``words`` is only a reference, so looking up neighbouring words is cheap. Select
    what you need from it before any join or aggregation, or every row will carry a full copy.
    """
    # posexplode_outer stops Spark from inferring a size filter that would split each text twice.
    exploded_df = docs.select(*keep, text.words(column).alias("words")).select(
        *keep, "words", F.posexplode_outer("words").alias("index", "word")
    )
    return exploded_df.filter(F.col("word").isNotNull()).select(
        *keep, "words", (F.col("index") + 1).alias("pos"), "word"
    )


def token_table(plots: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(plot_id, movie_id, pos, token, word, is_stop)`` with raw and lowercased tokens."""
    raw_tokens = F.posexplode(text.pieces("text", text.PUNCTUATION)).alias(
        "index", "token"
    )
    tokens = plots.select("plot_id", "movie_id", raw_tokens).select(
        "plot_id",
        "movie_id",
        (F.col("index") + 1).alias("pos"),
        "token",
        F.lower("token").alias("word"),
    )
    return mark_stop_words(tokens, stop_words)
