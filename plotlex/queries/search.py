"""Batch search queries that evaluate all saved searches together."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.operators.counts import word_frequencies
from plotlex.queries.shared_sql import (
    TERM_FREQ_CTE,
    MOVIE_METADATA_CTE,
    GENRES_CTE,
    FILTERED_TERM_FREQ_CTE,
    FILTERED_WORDS_CTE,
    PLOT_WORDS_CTE,
    SEARCH_WORDS_CTE,
)
from plotlex.search import boolean, positional, ranked, suggest
from plotlex.search.terms import get_search_terms
from plotlex.sources.tables import Tables


def search_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the movies that contain all required terms of a search and no excluded terms."""
    tables = Tables(spark, tables_dir)
    return boolean.match_movies(tables["saved_searches"], tables["plots"])


SEARCH_BOOLEAN_SQL = f"""
WITH {TERM_FREQ_CTE}, {SEARCH_WORDS_CTE}
SELECT search_id, movie_id, sum(tf)::BIGINT AS hits
FROM wanted JOIN counts USING (word)
ANTI JOIN (SELECT * FROM unwanted JOIN counts USING (word)) USING (search_id, movie_id)
GROUP BY search_id, movie_id, n_wanted HAVING count(*) = n_wanted"""


def search_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the plots that contain the search terms as an exact phrase."""
    tables = Tables(spark, tables_dir)
    return positional.match_phrases(tables["saved_searches"], tables["plots"])


SEARCH_PHRASE_SQL = f"""
WITH {PLOT_WORDS_CTE}, {SEARCH_WORDS_CTE},
starts AS (
    SELECT search_id, plot_id, movie_id, (pos - nth + 1)::INTEGER AS start
    FROM search_words JOIN plot_words USING (word)
    GROUP BY search_id, plot_id, movie_id, start, n_words HAVING count(*) = n_words
)
SELECT search_id, plot_id, movie_id, count(*) AS n_matches, min(start) AS first_pos
FROM starts GROUP BY ALL"""


def search_proximity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the plots in which all search terms occur within a 20-word window, in any order."""
    tables = Tables(spark, tables_dir)
    return positional.match_proximity(tables["saved_searches"], tables["plots"])


SEARCH_PROXIMITY_SQL = f"""
WITH {PLOT_WORDS_CTE}, {SEARCH_WORDS_CTE},
hits AS (SELECT * FROM wanted JOIN plot_words USING (word) WHERE n_wanted >= 2),
next_uses AS (
    SELECT search_id, plot_id, a.n_wanted, a.pos AS first_pos, b.word, min(b.pos) AS next_pos
    FROM hits a JOIN hits b USING (search_id, plot_id)
    WHERE b.pos BETWEEN a.pos AND a.pos + 19 GROUP BY ALL
),
runs AS (
    SELECT search_id, plot_id, max(next_pos) - first_pos + 1 AS span, first_pos
    FROM next_uses GROUP BY search_id, plot_id, first_pos, n_wanted HAVING count(*) = n_wanted
)
SELECT * FROM runs
QUALIFY row_number() OVER (PARTITION BY search_id, plot_id ORDER BY span, first_pos) = 1"""


def search_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most relevant movies for each search by BM25, with their titles."""
    tables = Tables(spark, tables_dir)
    top_movies = ranked.rank_movies(
        tables["saved_searches"], tables["plots"], tables["stop_words"]
    )
    return ranked.with_titles(top_movies, tables["movies"])


SEARCH_RANKED_SQL = f"""
WITH {FILTERED_TERM_FREQ_CTE}, {SEARCH_WORDS_CTE}, {MOVIE_METADATA_CTE},
lengths AS (
    SELECT movie_id, sum(tf) / avg(sum(tf)) OVER () AS relative_length, count(*) OVER () AS n
    FROM kept_counts GROUP BY movie_id
),
scores AS (
    SELECT search_id, movie_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5))
               * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM kept_counts)
    JOIN lengths USING (movie_id) JOIN wanted USING (word) GROUP BY ALL
)
SELECT search_id, row_number() OVER best::INTEGER AS place, movie_id, score, title
FROM scores LEFT JOIN facts USING (movie_id)
WINDOW best AS (PARTITION BY search_id ORDER BY round(score, 6) DESC, movie_id)
QUALIFY place <= 10"""


def search_genre_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each search's matching movies by genre."""
    movies = Tables(spark, tables_dir)["movies"]
    return boolean.compute_genre_facets(search_boolean(spark, tables_dir), movies)


SEARCH_GENRE_FACETS_SQL = f"""
WITH {GENRES_CTE},
matches AS (SELECT *, count(*) OVER (PARTITION BY search_id) AS n FROM ({SEARCH_BOOLEAN_SQL}))
SELECT search_id, genre, count(*) AS n_movies, n AS n_matches
FROM matches JOIN genres USING (movie_id) GROUP BY ALL"""


def keyword_in_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every occurrence of a search term with five words of context on either side."""
    tables = Tables(spark, tables_dir)
    return positional.build_concordance(
        tables["saved_searches"], tables["plots"], tables["stop_words"]
    )


KEYWORD_IN_CONTEXT_SQL = f"""
WITH {FILTERED_WORDS_CTE}, {SEARCH_WORDS_CTE},
texts AS (SELECT plot_id, list(word ORDER BY pos) AS words FROM plot_words GROUP BY plot_id)
SELECT plot_id, pos, word,
       coalesce(array_to_string(words[greatest(pos - 5, 1):pos - 1], ' '), '') AS left_context,
       coalesce(array_to_string(words[pos + 1:pos + 5], ' '), '') AS right_context
FROM kept_words SEMI JOIN wanted USING (word) JOIN texts USING (plot_id)"""


def prefix_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build an autocomplete table of the five most frequent words for each short prefix."""
    tables = Tables(spark, tables_dir)
    return suggest.suggest_completions(
        word_frequencies(tables["plots"], stop_words=tables["stop_words"])
    )


PREFIX_COMPLETIONS_SQL = f"""
WITH {FILTERED_WORDS_CTE},
prefixed AS (
    SELECT DISTINCT left(word, unnest([1, 2, 3, 4])) AS prefix, word, freq
    FROM (SELECT word, count(*) AS freq FROM kept_words GROUP BY word)
)
SELECT prefix, row_number() OVER best::INTEGER AS place, word, freq
FROM prefixed WINDOW best AS (PARTITION BY prefix ORDER BY freq DESC, word)
QUALIFY place <= 5"""


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the closest plot words by edit distance for each out-of-vocabulary search term."""
    tables = Tables(spark, tables_dir)
    search_terms = get_search_terms(tables["saved_searches"])
    return suggest.suggest_corrections(search_terms, word_frequencies(tables["plots"]))


def _single_byte_encode_sql(word: str) -> str:
    """Return SQL that encodes each character as its position in ``unknown_word``.

    This is needed because DuckDB measures edit distance in bytes rather than characters.
    """
    positions = f"[chr(1 + instr(unknown_word, c)::INTEGER) FOR c IN split({word}, '')]"
    return f"array_to_string({positions}, '')"


SPELLING_SUGGESTIONS_SQL = f"""
WITH {PLOT_WORDS_CTE}, {SEARCH_WORDS_CTE},
known AS (SELECT word, count(*) AS freq FROM plot_words GROUP BY word),
missing AS (SELECT DISTINCT word AS unknown_word FROM wanted ANTI JOIN known USING (word)),
measured AS (
    SELECT unknown_word, word, freq, levenshtein(
        {_single_byte_encode_sql("unknown_word")}, {_single_byte_encode_sql("word")}
    )::INTEGER AS distance
    FROM missing JOIN known ON abs(length(word) - length(unknown_word)) <= 2
)
SELECT unknown_word, row_number() OVER best::INTEGER AS place, word AS suggestion, distance, freq
FROM measured WHERE distance <= 2
WINDOW best AS (PARTITION BY unknown_word ORDER BY distance, freq DESC, word)
QUALIFY place <= 3"""
