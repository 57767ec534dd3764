"""Token counts. Map-side partial aggregation keeps common words from becoming hot keys."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.functions.text import piece_count
from plotlex.operators.portions import (
    is_small_input,
    repartition_if_large,
    estimate_partition_count,
)
from plotlex.operators.skew import HotKeys, split_by_hot_keys, find_hot_keys
from plotlex.operators.tokens import word_rows
from plotlex.sources import paths
from plotlex.sources.scratch import Stored

# Maximum number of hot movies that fit in a bigint bitmask, at one bit per movie.
_FLAGGED_MOVIES = 64


def count_tokens(tokens: DataFrame) -> DataFrame:
    """Return a single row with ``total_words``, the number of token rows."""
    return tokens.agg(F.count("*").alias("total_words"))


def total_words(docs: DataFrame) -> DataFrame:
    """Return a single row with ``total_words``, the token count of all texts, without exploding."""
    return docs.agg(
        F.coalesce(F.sum(piece_count("text")), F.lit(0)).alias("total_words")
    )


def count_by_word(tokens: DataFrame, *by: str) -> DataFrame:
    """Count the occurrences of each word, returning ``(*by, word, freq)``."""
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("freq"))


def count_by_document(tokens: DataFrame, *doc_keys: str) -> DataFrame:
    """Count the occurrences of each word per document, returning ``(word, *doc_keys, tf)``."""
    return tokens.groupBy("word", *doc_keys).agg(F.count("*").alias("tf"))


def word_frequencies(
    docs: DataFrame, *by: str, stop_words: DataFrame | None = None
) -> DataFrame:
    """Tokenize the texts and return ``(*by, word, freq)``."""
    return count_by_word(word_rows(docs, *by, stop_words=stop_words), *by)


def term_frequencies(
    plots: DataFrame, stop_words: DataFrame | None = None, size: int | None = None
) -> DataFrame:
    """Tokenize the plots and return ``(word, movie_id, tf)``, treating each movie as one document.

    A large input is repartitioned by movie, so the counts in each partition are final and need no
    further shuffle. Only movies with more text than the target partition size are spread across
    tasks and aggregated afterwards. ``size`` is the input size in bytes, for plots that are not
    read from files.
    """
    size = paths.estimate_input_size(plots) if size is None else size

    def count_terms(df: DataFrame, *by: str) -> DataFrame:
        partitioned = repartition_if_large(df, *by, size=size)
        return count_by_document(
            word_rows(partitioned, "movie_id", stop_words=stop_words), "movie_id"
        )

    if is_small_input(plots, size):
        return count_terms(plots)
    hot = find_hot_keys(plots, "movie_id", F.octet_length("text"), settings.CHUNK_BYTES)
    if not hot:
        return count_terms(plots, "movie_id")
    hot_plots, other_plots = split_by_hot_keys(plots, "movie_id", hot)
    return count_terms(hot_plots, "movie_id", "text").union(
        count_terms(other_plots, "movie_id")
    )


def count_with_movies(
    plots: DataFrame,
    tokenize: Callable[..., DataFrame],
    keys: list[str],
    hot: HotKeys,
    order: Column | None = None,
) -> DataFrame:
    """Return ``(*keys, freq, n_movies)`` over the output of ``tokenize(plots, *columns_to_keep)``.

    Plots are partitioned by movie before tokenizing, so each task can count its distinct movies
    locally and the counts are shuffled only once. Plots of the ``hot`` movies are salted across all
    tasks, and those movies are counted with a bitmask that has one bit per movie.

    For keys that rarely repeat within a movie, pass an ``order`` expression derived from the keys.
    Each task then finds duplicates by sorting, which uses less memory, and emits its counts in that
    order.
    """
    # This aggregation holds two hash tables of keys, so halve the input per task.
    size = 2 * paths.estimate_input_size(plots)
    if isinstance(hot, Stored) or len(hot) > _FLAGGED_MOVIES:
        tokens = tokenize(
            repartition_if_large(plots, "movie_id", "text", size=size), "movie_id"
        )
        n_movies = F.count_distinct("movie_id")
        return tokens.groupBy(*keys).agg(
            F.count("*").alias("freq"), n_movies.alias("n_movies")
        )

    hot_index = (
        F.array_position(F.lit(list(hot)), F.col("movie_id")) if hot else F.lit(0)
    )
    flagged = plots.withColumn("_flag", hot_index.cast("int"))
    # Sorting buffers every duplicate of a text, so salt by plot_id, if present, to spread them out.
    salt_col = "plot_id" if order is not None and "plot_id" in plots.columns else "text"
    flagged = flagged.withColumn("_part", F.when(F.col("_flag") > 0, F.hash(salt_col)))
    partition_keys = ["movie_id", "_flag", "_part"]
    partitioned = flagged.repartition(
        estimate_partition_count(plots, size),
        *(partition_keys if hot else partition_keys[:1])
    )
    tokens = tokenize(partitioned, *partition_keys)
    if order is None:
        partial_counts = tokens.groupBy(*partition_keys, *keys).count()
    else:
        # Count every occurrence, but keep movie_id only on the first so each movie is counted once.
        row_num = F.row_number().over(
            Window.partitionBy(order, *keys, *partition_keys).orderBy("movie_id")
        )
        movie_id_if_first = F.when(row_num == 1, F.col("movie_id"))
        partial_counts = tokens.withColumns(
            {"count": F.lit(1), "movie_id": movie_id_if_first}
        )
    hot_bitmask = F.bit_or(F.expr("if(_flag > 0, shiftleft(1L, _flag - 1), 0L)"))
    n_movies = F.count(F.when(F.col("_flag") == 0, F.col("movie_id"))) + F.bit_count(
        hot_bitmask
    )
    return partial_counts.groupBy(*keys).agg(
        F.sum("count").alias("freq"), n_movies.alias("n_movies")
    )


def sum_by_key(keys: list[str], *tables: DataFrame) -> DataFrame:
    """Sum every non-key column by key across all tables, treating missing values as 0.

    This is equivalent to a full outer join of counts, but costs only one pre-aggregated shuffle.
    """
    unioned = union_by_name(*tables)
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[sum_or_zero(name).alias(name) for name in value_cols]
    )


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
