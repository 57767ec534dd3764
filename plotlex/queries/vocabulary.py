"""Queries for word and phrase statistics."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.operators import phrases
from plotlex.operators.counts import term_frequencies, word_frequencies
from plotlex.queries.shared_sql import (
    TERM_FREQ_CTE,
    MOVIE_METADATA_CTE,
    GENRES_CTE,
    FILTERED_WORDS_CTE,
    TOKEN_COUNT_EXPR,
    PLOT_WORDS_CTE,
    WORD_PATTERN,
)
from plotlex.reports import vocabulary
from plotlex.sources.scratch import create_scratch_dir
from plotlex.sources.tables import Tables, write_table


def word_freq_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the words of a generic document table by frequency within each language."""
    return vocabulary.rank_words_by_language(Tables(spark, tables_dir)["documents"])


WORD_FREQ_BY_LANGUAGE_SQL = f"""
SELECT lang, word, count(*) AS freq,
       row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word) AS freq_rank
FROM (SELECT lang, lower(unnest(regexp_extract_all(text, {WORD_PATTERN}))) AS word FROM documents)
GROUP BY lang, word"""


def word_rank_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each word's frequency rank and the cumulative corpus coverage at that rank."""
    return vocabulary.compute_rank_coverage(
        word_frequencies(Tables(spark, tables_dir)["plots"])
    )


WORD_RANK_COVERAGE_SQL = f"""
WITH {PLOT_WORDS_CTE}
SELECT word, freq, row_number() OVER ranking AS freq_rank,
       sum(freq) OVER ranking / sum(freq) OVER () AS coverage
FROM (SELECT word, count(*) AS freq FROM plot_words GROUP BY word)
WINDOW ranking AS (ORDER BY freq DESC, word)"""


def word_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the term dictionary, with a dense id and corpus statistics for every word."""
    term_dictionary = vocabulary.dictionary(
        term_frequencies(Tables(spark, tables_dir)["plots"])
    )
    return write_table(term_dictionary, create_scratch_dir(spark, "dictionary"))


WORD_DICTIONARY_SQL = f"""
WITH {TERM_FREQ_CTE}
SELECT word, row_number() OVER (ORDER BY word) - 1 AS word_id, sum(tf)::BIGINT AS freq,
       count(*) AS n_movies, max(tf) AS max_tf,
       first(movie_id ORDER BY tf DESC, movie_id) AS top_movie_id
FROM counts GROUP BY word"""


def plot_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens, words, distinct words and stop words in each movie's plots."""
    tables = Tables(spark, tables_dir)
    return vocabulary.compute_plot_lengths(tables["plots"], tables["stop_words"])


PLOT_LENGTHS_SQL = f"""
WITH {PLOT_WORDS_CTE},
sizes AS (
    SELECT movie_id, count(*) AS n_plots, sum({TOKEN_COUNT_EXPR})::BIGINT AS n_tokens
    FROM plots GROUP BY movie_id
)
SELECT movie_id, n_plots, n_tokens, count(word) AS n_words, count(DISTINCT word) AS n_distinct,
       count(word) FILTER (word IN (SELECT word FROM stop_words)) AS n_stop
FROM sizes LEFT JOIN plot_words USING (movie_id) GROUP BY movie_id, n_plots, n_tokens"""


def stop_word_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find words that occur in at least 5% of movies and are not already stop words."""
    tables = Tables(spark, tables_dir)
    return vocabulary.find_stop_word_candidates(tables["plots"], tables["stop_words"])


STOP_WORD_CANDIDATES_SQL = f"""
WITH {FILTERED_WORDS_CTE},
spread AS (
    SELECT word, count(DISTINCT movie_id) AS n_movies, count(*) AS freq,
           (SELECT count(DISTINCT movie_id) FROM plot_words) AS n_all
    FROM kept_words GROUP BY word
)
SELECT word, n_movies, freq, n_movies / n_all AS movie_share
FROM spread WHERE n_movies * 20 >= n_all"""


def phrase_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the bigrams and trigrams that occur at least twice."""
    return phrases.phrase_frequencies(Tables(spark, tables_dir)["plots"])


PHRASE_FREQ_SQL = f"""
WITH {PLOT_WORDS_CTE},
runs AS (
    SELECT movie_id, word || ' ' || lead(word) OVER plot AS two, lead(word, 2) OVER plot AS third
    FROM plot_words WINDOW plot AS (PARTITION BY plot_id ORDER BY pos)
),
phrases AS (
    SELECT movie_id, two AS phrase, 2 AS n_words FROM runs
    UNION ALL SELECT movie_id, two || ' ' || third, 3 FROM runs
)
SELECT phrase, n_words, count(*) AS freq, count(DISTINCT movie_id) AS n_movies
FROM phrases WHERE phrase IS NOT NULL GROUP BY phrase, n_words HAVING freq >= 2"""


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score bigrams by pointwise mutual information (PMI) to find names and fixed expressions."""
    tables = Tables(spark, tables_dir)
    return phrases.collocations(tables["plots"], tables["stop_words"])


COLLOCATIONS_SQL = f"""
WITH {FILTERED_WORDS_CTE},
pairs AS (
    SELECT a.word AS first_word, b.word AS second_word, count(*) AS freq
    FROM kept_words a JOIN kept_words b ON a.plot_id = b.plot_id AND a.pos + 1 = b.pos
    GROUP BY ALL
)
SELECT *, ln(freq * sum(freq) OVER () / (sum(freq) OVER (PARTITION BY first_word)
                                         * sum(freq) OVER (PARTITION BY second_word))) AS pmi
FROM pairs QUALIFY freq >= 5"""


def word_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sparse co-occurrence matrix of words within five positions of each other."""
    tables = Tables(spark, tables_dir)
    return phrases.cooccurrences(tables["plots"], tables["stop_words"])


WORD_COOCCURRENCE_SQL = f"""
WITH {FILTERED_WORDS_CTE}
SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b, count(*) AS freq
FROM (SELECT plot_id, word, pos + unnest([1, 2, 3, 4, 5]) AS pos FROM kept_words) a
JOIN kept_words b USING (plot_id, pos)
WHERE a.word <> b.word GROUP BY ALL HAVING freq >= 3"""


def genre_distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 25 most distinctive words in each genre's plots, relative to the corpus."""
    tables = Tables(spark, tables_dir)
    return vocabulary.find_distinctive_words(
        tables["plots"], tables["movies"], tables["stop_words"]
    )


GENRE_DISTINCTIVE_WORDS_SQL = f"""
WITH {FILTERED_WORDS_CTE}, {GENRES_CTE},
corpus AS (SELECT word, count(*) / sum(count(*)) OVER () AS q FROM kept_words GROUP BY word),
by_genre AS (
    SELECT genre, word, count(*) AS freq, count(*) / sum(count(*)) OVER (PARTITION BY genre) AS p
    FROM kept_words JOIN genres USING (movie_id) GROUP BY genre, word
)
SELECT genre, row_number() OVER best::INTEGER AS place, word, freq, score
FROM (SELECT *, freq * ln(p / q) AS score FROM by_genre JOIN corpus USING (word))
WINDOW best AS (PARTITION BY genre ORDER BY round(score, 6) DESC, word)
QUALIFY place <= 25"""


def word_trends_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each word's relative frequency by release decade."""
    tables = Tables(spark, tables_dir)
    return vocabulary.compute_trends_by_decade(tables["plots"], tables["movies"])


WORD_TRENDS_BY_DECADE_SQL = f"""
WITH {PLOT_WORDS_CTE}, {MOVIE_METADATA_CTE}
SELECT word, decade, count(*) AS freq, count(DISTINCT movie_id) AS n_movies,
       count(*) * 1000000 / sum(count(*)) OVER (PARTITION BY decade) AS per_million
FROM plot_words JOIN facts USING (movie_id) WHERE decade IS NOT NULL GROUP BY word, decade"""


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute new word counts and cumulative vocabulary size by release year."""
    tables = Tables(spark, tables_dir)
    return vocabulary.compute_growth_by_year(tables["plots"], tables["movies"])


VOCABULARY_GROWTH_SQL = f"""
WITH {PLOT_WORDS_CTE}, {MOVIE_METADATA_CTE},
dated AS (
    SELECT word, release_year, min(release_year) OVER (PARTITION BY word) AS first_year
    FROM plot_words JOIN facts USING (movie_id) WHERE release_year IS NOT NULL
),
years AS (
    SELECT release_year, count(*) AS n_words, count(DISTINCT word) AS n_distinct,
           count(DISTINCT word) FILTER (release_year = first_year) AS n_new
    FROM dated GROUP BY release_year
)
SELECT *, sum(n_new) OVER (ORDER BY release_year)::BIGINT AS vocabulary FROM years"""
