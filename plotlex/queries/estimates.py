"""Approximate queries backed by bounded-size sketches and histograms."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.operators import sketches
from plotlex.operators.tokens import word_rows
from plotlex.queries.shared_sql import GENRES_CTE, TOKEN_COUNT_EXPR
from plotlex.reports.movies import compute_plot_length_quantiles
from plotlex.search.terms import get_search_terms
from plotlex.sources.scratch import create_scratch_dir
from plotlex.sources.tables import Tables, write_table


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one sketch per day and estimate the daily and cumulative distinct word counts."""
    daily_sketches = sketches.daily_vocabulary_sketches(
        Tables(spark, tables_dir)["plots"]
    )
    return sketches.vocabulary_by_day(
        write_table(daily_sketches, create_scratch_dir(spark, "daily-sketches"))
    )


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most frequent words, excluding stop words, without counting the full vocabulary."""
    tables = Tables(spark, tables_dir)
    return sketches.frequent_words(
        word_rows(tables["plots"], stop_words=tables["stop_words"])
    )


def approx_word_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a count-min sketch of the plots and estimate the frequency of each search term."""
    tables = Tables(spark, tables_dir)
    sketch = sketches.CountMinSketch()
    counters = sketch.summarize(word_rows(tables["plots"]))
    stored_counters = write_table(counters, create_scratch_dir(spark, "word-counters"))
    return sketch.estimate(stored_counters, get_search_terms(tables["saved_searches"]))


def approx_plot_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 plot length for each genre from a histogram."""
    tables = Tables(spark, tables_dir)
    return compute_plot_length_quantiles(tables["plots"], tables["movies"])


APPROX_PLOT_LENGTH_QUANTILES_SQL = f"""
WITH {GENRES_CTE},
by_genre AS (
    SELECT genre, count(*) AS n, list_sort(list({TOKEN_COUNT_EXPR})) AS lengths
    FROM plots JOIN genres USING (movie_id) GROUP BY genre
)
SELECT genre, n AS n_plots, lengths[(50 * n + 99) // 100] AS p50,
       lengths[(90 * n + 99) // 100] AS p90, lengths[(99 * n + 99) // 100] AS p99
FROM by_genre"""
