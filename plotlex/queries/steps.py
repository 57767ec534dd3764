"""Individual steps of the file jobs, exposed as queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.operators import counts, groups, postings, ranking, tokens
from plotlex.plans.file_jobs import parse_actors, parse_titles
from plotlex.queries.shared_sql import (
    TERM_FREQ_CTE,
    FILTERED_WORDS_CTE,
    TOKEN_PATTERN,
    TOKEN_COUNT_EXPR,
    PLOT_WORDS_CTE,
    POSTINGS_EXPR,
    TAGGED_UNION_CTE,
)
from plotlex.sources.tables import Tables


def _read_plot_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)["plots"].select("plot_id", "text")


def _read_titles_and_actors(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, tables_dir)
    titles = parse_titles(tables["movie_lines"]).rows()
    return titles, parse_actors(tables["character_lines"]).rows()


def normalize_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace commas, periods and hyphens with spaces in all plots."""
    return tokens.normalize_punctuation(_read_plot_texts(spark, tables_dir))


NORMALIZE_PUNCTUATION_SQL = (
    "SELECT plot_id, translate(text, ',.-', '   ') AS text FROM plots"
)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split all plots on whitespace, returning one row per token."""
    return tokens.tokenize(_read_plot_texts(spark, tables_dir))


TOKENIZE_SQL = f"SELECT plot_id, unnest(regexp_extract_all(text, {TOKEN_PATTERN})) AS word FROM plots"


def fold_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase the tokens of the normalized plots to produce words."""
    return tokens.fold_case(tokens.tokenize(normalize_punctuation(spark, tables_dir)))


FOLD_CASE_SQL = f"""
WITH {PLOT_WORDS_CTE}
SELECT plot_id, word FROM plot_words"""


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter stop words out of the plots' word occurrences."""
    stop_words = Tables(spark, tables_dir)["stop_words"]
    return tokens.remove_stop_words(fold_case(spark, tables_dir), stop_words)


REMOVE_STOP_WORDS_SQL = f"""
WITH {FILTERED_WORDS_CTE}
SELECT plot_id, word FROM kept_words"""


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the whitespace-delimited tokens across all plots."""
    return counts.count_tokens(tokenize(spark, tables_dir))


COUNT_TOKENS_SQL = (
    f"SELECT coalesce(sum({TOKEN_COUNT_EXPR}), 0)::BIGINT AS total_words FROM plots"
)


def count_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each word in the plots."""
    return counts.count_by_word(fold_case(spark, tables_dir))


COUNT_BY_WORD_SQL = f"""
WITH {PLOT_WORDS_CTE}
SELECT word, count(*) AS freq FROM plot_words GROUP BY word"""


def sort_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort all words in the plots by descending frequency."""
    return ranking.sort_by_frequency(count_by_word(spark, tables_dir))


SORT_BY_FREQUENCY_SQL = f"""{COUNT_BY_WORD_SQL}
ORDER BY freq DESC, word"""


def collect_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the plots' term frequencies into one posting list per word."""
    return postings.collect_postings(
        counts.term_frequencies(Tables(spark, tables_dir)["plots"])
    )


COLLECT_POSTINGS_SQL = f"""
WITH {TERM_FREQ_CTE}
SELECT word, count(*) AS n_movies, {POSTINGS_EXPR} FROM counts GROUP BY word"""


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the dump's titles and actors into rows of id, source tag and value."""
    return groups.tagged_union(*_read_titles_and_actors(spark, tables_dir))


TAGGED_UNION_SQL = f"""
WITH {TAGGED_UNION_CTE}
SELECT * FROM tagged"""


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort the dump's titles and actors lexicographically by id."""
    return ranking.sort_by_key(tagged_union(spark, tables_dir), "id", "tag", "val")


SORT_BY_KEY_SQL = f"""{TAGGED_UNION_SQL}
ORDER BY id, tag, val"""


def cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cogroup the dump's titles and actors by id, with one array per source."""
    return groups.cogroup(*_read_titles_and_actors(spark, tables_dir))


COGROUP_SQL = f"""
WITH {TAGGED_UNION_CTE}
SELECT id, coalesce(list(val ORDER BY val) FILTER (tag = 1), []) AS left_values,
       coalesce(list(val ORDER BY val) FILTER (tag = 2), []) AS right_values
FROM tagged GROUP BY id"""


def sort_within_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect each id's values into a sorted array, with titles before actors."""
    return groups.sort_within_group(tagged_union(spark, tables_dir))


SORT_WITHIN_GROUP_SQL = f"""
WITH {TAGGED_UNION_CTE}
SELECT id, list(val ORDER BY tag, val) AS vals FROM tagged GROUP BY id"""


def concat_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate each id's values with commas and count the values from each source."""
    return groups.concat_by_key(tagged_union(spark, tables_dir))


CONCAT_BY_KEY_SQL = f"""
WITH {TAGGED_UNION_CTE}
SELECT id, count(*) FILTER (tag = 1) AS n_left, count(*) FILTER (tag = 2) AS n_right,
       string_agg(val, ',' ORDER BY tag, val) AS joined
FROM tagged GROUP BY id"""
