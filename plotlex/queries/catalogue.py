"""Queries on movies, casts and characters."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.operators import groups
from plotlex.operators.counts import term_frequencies
from plotlex.queries.shared_sql import (
    MOVIE_METADATA_CTE,
    GENRES_CTE,
    FILTERED_TERM_FREQ_CTE,
    TOKEN_COUNT_EXPR,
    PLOT_WORDS_CTE,
    ROLES_CTE,
    TAGGED_UNION_CTE,
    WORD_PATTERN,
)
from plotlex.queries.steps import tagged_union
from plotlex.reports import cast, movies
from plotlex.sources.scratch import create_scratch_dir
from plotlex.sources.tables import Tables, write_table


def title_cast_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cogroup titles and actors by movie into two arrays, a lossless form of the join."""
    tables = Tables(spark, tables_dir)
    titles = tables["movies"].select("movie_id", "title")
    actors = tables["credits"].select("movie_id", "actor")
    return groups.cogroup(titles, actors).toDF("movie_id", "titles", "actors")


TITLE_CAST_COGROUP_SQL = """
SELECT movie_id,
       coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS titles,
       coalesce(list(actor ORDER BY actor) FILTER (actor IS NOT NULL), []) AS actors
FROM (SELECT movie_id, title FROM movies UNION ALL BY NAME SELECT movie_id, actor FROM credits)
GROUP BY movie_id"""


def title_cast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the dump's titles and actors within each id, titles first; scales to any cast size."""
    return groups.number_within_group(tagged_union(spark, tables_dir))


TITLE_CAST_ROWS_SQL = f"""
WITH {TAGGED_UNION_CTE}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY tag, val) AS pos, tag, val FROM tagged"""


def movie_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one summary row per movie: title, year, cast size, and plot and word counts."""
    tables = Tables(spark, tables_dir)
    profiles = movies.profiles(tables["movies"], tables["credits"], tables["plots"])
    return write_table(profiles, create_scratch_dir(spark, "profiles"))


MOVIE_PROFILES_SQL = f"""
SELECT movie_id, min(title) AS title, min(release_year) AS release_year,
       count(credit) AS n_credits, count(DISTINCT actor_id) AS n_actors,
       count(pieces) AS n_plots, coalesce(sum(pieces), 0)::BIGINT AS total_words
FROM (
    SELECT movie_id, title, release_year FROM movies
    UNION ALL BY NAME SELECT movie_id, actor_id, 1 AS credit FROM credits
    UNION ALL BY NAME SELECT movie_id, {TOKEN_COUNT_EXPR} AS pieces FROM plots
)
WHERE movie_id IS NOT NULL GROUP BY movie_id"""


def genre_decade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count movies, actors and words by genre and decade, without double counting in subtotals."""
    tables = Tables(spark, tables_dir)
    return movies.genre_decade_summary(
        tables["movies"], tables["credits"], tables["plots"]
    )


GENRE_DECADE_SUMMARY_SQL = f"""
WITH {GENRES_CTE}, {MOVIE_METADATA_CTE},
texts AS (SELECT movie_id, sum({TOKEN_COUNT_EXPR}) AS pieces FROM plots GROUP BY movie_id),
cells AS (
    SELECT genre, decade, count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT actor_id) AS n_actors, list(DISTINCT [movie_id, pieces]) AS lengths
    FROM genres JOIN facts USING (movie_id)
    LEFT JOIN texts USING (movie_id) LEFT JOIN credits USING (movie_id)
    WHERE decade IS NOT NULL GROUP BY CUBE (genre, decade)
)
SELECT genre, decade, n_movies, n_actors,
       coalesce(list_sum([entry[2] FOR entry IN lengths]), 0)::BIGINT AS total_words
FROM cells"""


def actor_filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per actor with their movies in release order."""
    tables = Tables(spark, tables_dir)
    return cast.build_filmographies(tables["credits"], tables["movies"])


ACTOR_FILMOGRAPHY_SQL = f"""
WITH {ROLES_CTE}, {MOVIE_METADATA_CTE},
names AS (
    SELECT actor_id, actor FROM credits WHERE movie_id IS NOT NULL AND actor IS NOT NULL
    GROUP BY actor_id, actor
    QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY count(*) DESC, actor) = 1
)
SELECT actor_id, actor, count(*) AS n_movies,
       min(release_year) AS first_year, max(release_year) AS last_year,
       coalesce(list(title ORDER BY release_year NULLS LAST, movie_id)
                FILTER (title IS NOT NULL), []) AS titles
FROM roles LEFT JOIN facts USING (movie_id) LEFT JOIN names USING (actor_id)
GROUP BY actor_id, actor"""


def character_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each character's mentions in their movie's plots, to distinguish leads from extras."""
    tables = Tables(spark, tables_dir)
    return cast.character_mentions(tables["credits"], tables["plots"])


CHARACTER_MENTIONS_SQL = f"""
WITH {PLOT_WORDS_CTE},
characters AS (
    SELECT DISTINCT movie_id, character_name, regexp_extract_all(character_name, {WORD_PATTERN}) AS tokens
    FROM credits WHERE movie_id IS NOT NULL AND len(tokens) > 0
),
name_words AS (
    SELECT movie_id, character_name, lower(unnest(tokens)) AS word,
           generate_subscripts(tokens, 1) AS nth, len(tokens) AS n_words
    FROM characters
),
mentions AS (
    SELECT movie_id, character_name, plot_id FROM name_words JOIN plot_words USING (movie_id, word)
    GROUP BY movie_id, character_name, plot_id, pos - nth, n_words HAVING count(*) = n_words
)
SELECT movie_id, character_name, count(plot_id) AS n_mentions, count(DISTINCT plot_id) AS n_plots
FROM characters LEFT JOIN mentions USING (movie_id, character_name) GROUP BY ALL"""


def actor_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most frequent words in each actor's movie plots, excluding stop words."""
    tables = Tables(spark, tables_dir)
    term_freqs = term_frequencies(tables["plots"], tables["stop_words"])
    return cast.get_top_words_by_actor(tables["credits"], term_freqs)


ACTOR_TOP_WORDS_SQL = f"""
WITH {FILTERED_TERM_FREQ_CTE}, {ROLES_CTE}
SELECT actor_id, row_number() OVER best::INTEGER AS place, word, sum(tf)::BIGINT AS freq
FROM roles JOIN kept_counts USING (movie_id) GROUP BY actor_id, word
WINDOW best AS (PARTITION BY actor_id ORDER BY sum(tf) DESC, word)
QUALIFY place <= 5"""
