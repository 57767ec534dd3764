"""Queries that build inverted index variants and apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.operators import postings, weights
from plotlex.operators.counts import term_frequencies
from plotlex.operators.tokens import token_table
from plotlex.plans.stores import PlotStore, update_index
from plotlex.queries.shared_sql import (
    TERM_FREQ_CTE,
    EDITED_PLOTS_CTE,
    PLOT_WORDS_CTE,
    POSTINGS_EXPR,
    TFIDF_CTE,
    WORD_PATTERN,
)
from plotlex.sources.scratch import create_scratch_dir
from plotlex.sources.tables import Tables, write_table


def plot_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all plots and write a table of tokens with positions and stop word flags."""
    tables = Tables(spark, tables_dir)
    tokens = token_table(tables["plots"], tables["stop_words"])
    return write_table(tokens, create_scratch_dir(spark, "tokens"))


PLOT_TOKENS_SQL = f"""
WITH {PLOT_WORDS_CTE}
SELECT plot_id, movie_id, pos, token, word, word IN (SELECT word FROM stop_words) AS is_stop
FROM plot_words"""


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write term frequencies sorted by word and movie, a flat index that avoids oversized rows."""
    term_freqs = term_frequencies(Tables(spark, tables_dir)["plots"])
    return write_table(
        term_freqs,
        create_scratch_dir(spark, "term-frequencies"),
        order=["word", "movie_id"],
    )


TERM_FREQUENCY_SQL = f"""
WITH {TERM_FREQ_CTE}
SELECT * FROM counts
ORDER BY word, movie_id"""


def inverted_index_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an index with posting lists split into blocks by id range to bound row size."""
    blocks = postings.posting_blocks(
        term_frequencies(Tables(spark, tables_dir)["plots"])
    )
    return write_table(blocks, create_scratch_dir(spark, "index-blocks"))


INVERTED_INDEX_BLOCKS_SQL = f"""
WITH {TERM_FREQ_CTE}
SELECT word, (movie_id - (movie_id % 10000 + 10000) % 10000) // 10000 AS block,
       count(*) AS n_movies, {POSTINGS_EXPR}
FROM counts GROUP BY word, block"""


def positional_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an index with the positions of each word in each plot."""
    index = postings.positional_index(Tables(spark, tables_dir)["plots"])
    return write_table(index, create_scratch_dir(spark, "positional-index"))


POSITIONAL_INDEX_SQL = f"""
WITH {PLOT_WORDS_CTE}
SELECT word, plot_id, movie_id, count(*)::INTEGER AS tf, list(pos ORDER BY pos) AS positions
FROM plot_words GROUP BY word, plot_id, movie_id"""


def fielded_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a single index over titles, cast names and plots, with per-field term frequencies."""
    tables = Tables(spark, tables_dir)
    index = postings.fielded_index(tables["movies"], tables["credits"], tables["plots"])
    return write_table(index, create_scratch_dir(spark, "fielded-index"))


FIELDED_INDEX_SQL = f"""
WITH texts AS (
    SELECT DISTINCT movie_id, 'title' AS field, title AS text FROM movies
    UNION ALL SELECT DISTINCT movie_id, 'cast', actor FROM credits WHERE movie_id IS NOT NULL
    UNION ALL SELECT movie_id, 'plot', text FROM plots
)
SELECT word, movie_id, count(*) FILTER (field = 'title') AS title_tf,
       count(*) FILTER (field = 'cast') AS cast_tf, count(*) FILTER (field = 'plot') AS plot_tf
FROM (SELECT movie_id, field, lower(unnest(regexp_extract_all(text, {WORD_PATTERN}))) AS word FROM texts)
GROUP BY word, movie_id"""


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each movie."""
    tables = Tables(spark, tables_dir)
    return weights.unit_weights(term_frequencies(tables["plots"], tables["stop_words"]))


TFIDF_WEIGHTS_SQL = f"""
WITH {TFIDF_CTE}
SELECT movie_id, word, tf, score / sqrt(sum(score * score) OVER (PARTITION BY movie_id)) AS weight
FROM tfidf"""


def movie_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten keywords for each movie by TF-IDF score."""
    tables = Tables(spark, tables_dir)
    return weights.keywords(term_frequencies(tables["plots"], tables["stop_words"]))


MOVIE_KEYWORDS_SQL = f"""
WITH {TFIDF_CTE}
SELECT movie_id, row_number() OVER best::INTEGER AS place, word, score
FROM tfidf WINDOW best AS (PARTITION BY movie_id ORDER BY round(score, 6) DESC, word)
QUALIFY place <= 10"""


def plots_apply_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initialize the plot table, merge the edit feed into it and return the current plots."""
    tables = Tables(spark, tables_dir)
    store = PlotStore(spark, create_scratch_dir(spark, "plots"))
    store.initialize(tables.scan("plots"))
    store.apply(tables["plot_edits"])
    return store.plots()


PLOTS_APPLY_EDITS_SQL = f"""
WITH {EDITED_PLOTS_CTE}
SELECT * FROM edited_plots"""


def index_apply_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the plot index, then update it incrementally by tokenizing only the edited texts."""
    tables = Tables(spark, tables_dir)
    index = update_index(
        create_scratch_dir(spark, "index"), tables["plots"], tables["plot_edits"]
    )
    return index.postings().select("word", "postings")


INDEX_APPLY_EDITS_SQL = f"""
WITH {EDITED_PLOTS_CTE}
SELECT word, {POSTINGS_EXPR}
FROM (SELECT word, movie_id, count(*) AS tf FROM edited_words GROUP BY ALL) GROUP BY word"""
