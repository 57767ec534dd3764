"""Streaming queries that process all available input and return the materialized view."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.queries.shared_sql import (
    TERM_FREQ_CTE,
    DUMP_WORDS_CTE,
    EDITED_PLOTS_CTE,
    FILTERED_WORDS_CTE,
    TOKEN_COUNT_EXPR,
    PLOT_WORDS_CTE,
    POSTINGS_EXPR,
    SEARCH_WORDS_CTE,
    TAGGED_UNION_CTE,
    UTC_DAY_EXPR,
)
from plotlex.sources.scratch import create_scratch_dir
from plotlex.sources.tables import Tables
from plotlex.streaming import words
from plotlex.streaming.alerts import SearchAlerts
from plotlex.streaming.feeds import read_table_stream
from plotlex.streaming.titles import TitleCastLines, union_input_lines


def _read_stream(tables: Tables, table_name: str) -> DataFrame:
    return tables.spread(
        table_name, read_table_stream(tables.spark, tables.path(table_name), table_name)
    )


def stream_word_freq_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update word frequencies from a stream of plot lines, excluding stop words."""
    tables = Tables(spark, tables_dir)
    view = words.WordFrequencies(
        spark, create_scratch_dir(spark, "frequencies"), tables["stop_words"]
    )
    return view.catch_up(_read_stream(tables, "plot_lines"))


STREAM_WORD_FREQ_STOP_SQL = f"""
WITH {DUMP_WORDS_CTE}
SELECT word, count(*) AS freq FROM dump_words ANTI JOIN stop_words USING (word) GROUP BY word"""


def stream_daily_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update daily word counts by event time, including late-arriving plots."""
    view = words.DailyWordCounts(spark, create_scratch_dir(spark, "daily-counts"))
    return view.catch_up(_read_stream(Tables(spark, tables_dir), "plots"))


STREAM_DAILY_WORD_COUNT_SQL = f"""
SELECT {UTC_DAY_EXPR} AS added_on, count(*) AS n_plots, sum({TOKEN_COUNT_EXPR})::BIGINT AS total_words
FROM plots WHERE added_at IS NOT NULL GROUP BY added_on"""


def stream_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update a persisted inverted index from a stream of plots."""
    view = words.InvertedIndex(spark, create_scratch_dir(spark, "index"))
    return view.catch_up(_read_stream(Tables(spark, tables_dir), "plots"))


STREAM_INVERTED_INDEX_SQL = f"""
WITH {TERM_FREQ_CTE}
SELECT word, count(*) AS n_movies, {POSTINGS_EXPR} FROM counts GROUP BY word"""


def stream_title_cast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update each id's title-and-cast line from the movie and character streams."""
    tables = Tables(spark, tables_dir)
    stream = union_input_lines(
        _read_stream(tables, "movie_lines"), _read_stream(tables, "character_lines")
    )
    return TitleCastLines(spark, create_scratch_dir(spark, "title-cast")).catch_up(
        stream
    )


STREAM_TITLE_CAST_JOIN_SQL = f"""
WITH {TAGGED_UNION_CTE}
SELECT id, count(*) FILTER (tag = 1) AS n_titles, count(*) FILTER (tag = 2) AS n_actors,
       string_agg(val, ',' ORDER BY tag, val) AS joined
FROM tagged GROUP BY id"""


def stream_edited_word_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update word frequencies from a stream of edits, retracting the counts of replaced texts."""
    tables = Tables(spark, tables_dir)
    view = words.EditedWordFrequencies(
        spark, create_scratch_dir(spark, "edited-frequencies")
    )
    return view.initialize(tables["plots"]).catch_up(_read_stream(tables, "plot_edits"))


STREAM_EDITED_WORD_FREQ_SQL = f"""
WITH {PLOT_WORDS_CTE}, {EDITED_PLOTS_CTE}
SELECT word, freq, coalesce(initial_freq, 0) AS initial_freq
FROM (SELECT word, count(*) AS freq FROM edited_words GROUP BY word)
LEFT JOIN (SELECT word, count(*) AS initial_freq FROM plot_words GROUP BY word) USING (word)"""


def stream_search_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit an alert whenever an incoming plot matches a saved search."""
    tables = Tables(spark, tables_dir)
    view = SearchAlerts(
        spark, create_scratch_dir(spark, "alerts"), tables["saved_searches"]
    )
    return view.catch_up(_read_stream(tables, "plots"))


STREAM_SEARCH_ALERTS_SQL = f"""
WITH {PLOT_WORDS_CTE}, {SEARCH_WORDS_CTE}
SELECT search_id, plot_id, movie_id FROM wanted JOIN plot_words USING (word)
GROUP BY search_id, plot_id, movie_id, n_wanted HAVING count(DISTINCT word) = n_wanted
EXCEPT SELECT search_id, plot_id, movie_id FROM unwanted JOIN plot_words USING (word)"""


def stream_trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track the 20 words with the largest week-over-week increase in frequency."""
    tables = Tables(spark, tables_dir)
    view = words.TrendingWords(
        spark, create_scratch_dir(spark, "trends"), tables["stop_words"]
    )
    return view.catch_up(_read_stream(tables, "plots"))


STREAM_TRENDING_WORDS_SQL = f"""
WITH {FILTERED_WORDS_CTE},
weekly AS (
    SELECT date_trunc('week', {UTC_DAY_EXPR})::DATE AS week_start, word, count(*) AS freq
    FROM kept_words WHERE added_at IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT a.*, coalesce(b.freq, 0) AS previous_freq
    FROM weekly a LEFT JOIN weekly b ON a.word = b.word AND a.week_start = b.week_start + 7
)
SELECT week_start, row_number() OVER best::INTEGER AS place, word, freq, previous_freq
FROM compared WHERE freq > previous_freq
WINDOW best AS (PARTITION BY week_start ORDER BY freq - previous_freq DESC, word)
QUALIFY place <= 20"""
