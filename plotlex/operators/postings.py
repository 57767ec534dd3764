"""Inverted indexes. A posting is ``movie_id,tf``; lists are space-separated and sorted by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotlex.functions import text
from plotlex.functions.numbers import floor_div
from plotlex.operators.counts import sum_by_key
from plotlex.operators.portions import repartition_for_sort, repartition_if_large
from plotlex.operators.tokens import word_rows

BLOCK_WIDTH = 10_000

# Intermediate blocks are only concatenated into full lists, so fewer, wider blocks can be used.
_ASSEMBLY_BLOCK_WIDTH = 250_000


def posting_blocks(
    term_frequencies: DataFrame, width: int = BLOCK_WIDTH, summed: bool = True
) -> DataFrame:
    """Return ``(word, block, n_movies, postings)``, splitting lists into ranges of ``width`` ids.

    Each row holds at most ``width`` postings regardless of word frequency. Use this form of the
    index when a word's full posting list would exceed the row size limit.

    If ``summed`` is false, a word and movie may have multiple rows, including negative counts.
    These are summed within the same shuffle, and postings that sum to zero are dropped.
    """
    if width < 1:
        raise ValueError(f"block width must be positive, not {width}")
    blocked_df = term_frequencies.withColumn(
        "block", floor_div(F.col("movie_id"), width)
    )
    # A block's rows come from different tasks, so map-side aggregation would not help.
    blocked_df = repartition_for_sort(blocked_df, "word", "block")
    if not summed:
        summed_df = blocked_df.groupBy("word", "block", "movie_id").agg(
            F.sum("tf").alias("tf")
        )
        blocked_df = summed_df.filter(F.col("tf") != 0)
    by_block = blocked_df.groupBy("word", "block")
    posting = F.concat_ws(",", "movie_id", "tf")
    return by_block.agg(
        F.count("*").alias("n_movies"),
        _concat_ordered(posting, order="movie_id").alias("postings"),
    )


def collect_postings(term_frequencies: DataFrame, summed: bool = True) -> DataFrame:
    """Return ``(word, n_movies, postings)`` with each word's full posting list in one row.

    Blocks are sorted and serialized in parallel, so the final task for a word only concatenates
    strings. A row is limited to 2 GB, or about 150 million postings; for larger lists use
    :func:`posting_blocks`.
    """
    blocks_df = posting_blocks(term_frequencies, _ASSEMBLY_BLOCK_WIDTH, summed)
    return (
        repartition_for_sort(blocks_df, "word")
        .groupBy("word")
        .agg(
            F.sum("n_movies").alias("n_movies"),
            _concat_ordered(F.col("postings"), order="block").alias("postings"),
        )
    )


def expand_postings(index_df: DataFrame) -> DataFrame:
    """Explode full or blocked posting lists into ``(word, movie_id, tf)`` rows."""
    postings_df = index_df.select(
        "word", F.explode(F.split("postings", " ")).alias("posting")
    )
    return postings_df.select(
        "word",
        F.substring_index("posting", ",", 1).cast("bigint").alias("movie_id"),
        F.substring_index("posting", ",", -1).cast("bigint").alias("tf"),
    )


def _concat_ordered(value: Column, order: str) -> Column:
    """Concatenate a group's strings, sorted by ``order`` and separated by spaces."""
    entries = F.sort_array(F.collect_list(F.struct(order, value.alias("value"))))
    return F.array_join(entries["value"], " ")


def positional_index(plots: DataFrame) -> DataFrame:
    """Return ``(word, plot_id, movie_id, tf, positions)`` with 1-based positions.

    Each plot is inverted without a shuffle, by sorting its words and splitting the sorted array
    into runs of equal words.
    """
    id_cols = ["plot_id", "movie_id"]
    word_positions = F.transform(
        text.words("text"),
        lambda word, i: F.struct(word.alias("word"), (i + 1).alias("pos")),
    )
    # Exploding a one-element array forces a single evaluation. Otherwise the optimizer may inline
    # the expression into a later lambda and recompute it for every word.
    sorted_df = plots.select(
        *id_cols, F.explode(F.array(F.sort_array(word_positions))).alias("sorted")
    )
    entries = F.col("sorted")
    run_ends = F.array_compact(
        F.transform(
            entries,
            lambda entry, i: F.when(
                ~entry.word.eqNullSafe(F.get(entries, i + 1).word), i + 1
            ),
        )
    )
    runs_df = sorted_df.withColumn("ends", run_ends).select(
        *id_cols, "sorted", "ends", F.posexplode_outer("ends").alias("run", "end")
    )
    run_start = F.coalesce(F.get("ends", F.col("run") - 1), F.lit(0))
    run_length = F.col("end") - run_start
    return runs_df.filter(F.col("end").isNotNull()).select(
        entries[run_start].word.alias("word"),
        *id_cols,
        run_length.alias("tf"),
        F.slice(entries, run_start + 1, run_length).pos.alias("positions"),
    )


def fielded_index(movies: DataFrame, credits: DataFrame, plots: DataFrame) -> DataFrame:
    """Index titles, actor names and plots as ``(word, movie_id, title_tf, cast_tf, plot_tf)``.

    Titles and actor names are deduplicated per movie before counting.
    """

    def tokenize_field(df: DataFrame, column: str, count_col: str) -> DataFrame:
        return word_rows(df, "movie_id", column=column).withColumn(count_col, F.lit(1))

    def deduplicate(df: DataFrame, column: str) -> DataFrame:
        return repartition_if_large(
            df.select("movie_id", column), "movie_id", column
        ).distinct()

    titles_df = deduplicate(movies, "title")
    actors_df = deduplicate(credits.filter(F.col("movie_id").isNotNull()), "actor")
    return sum_by_key(
        ["word", "movie_id"],
        tokenize_field(titles_df, "title", "title_tf"),
        tokenize_field(actors_df, "actor", "cast_tf"),
        tokenize_field(
            repartition_if_large(plots, "movie_id", "text"), "text", "plot_tf"
        ),
    )
