"""Queries that validate the raw files, load them into tables and report on them directly."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.plans.loading import PARSERS, load_file
from plotlex.queries.shared_sql import (
    DUMP_FIELDS_CTE,
    DUMP_PLOTS_CTE,
    DUMP_WORDS_CTE,
    TOKEN_PATTERN,
    PLOT_WORDS_CTE,
    TAGGED_UNION_CTE,
    WORD_PATTERN,
)
from plotlex.reports import demographics, quality
from plotlex.sources import scratch
from plotlex.sources.dump import Dump
from plotlex.sources.lines import read_lines
from plotlex.sources.tables import Tables


def _load_table(spark: SparkSession, tables_dir: str, input_name: str) -> DataFrame:
    dump = Dump.from_tables(Tables(spark, tables_dir), input_name)
    return load_file(spark, dump.base, input_name, "table")


def load_plot_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the plot file into a table of movie ids and texts."""
    return _load_table(spark, tables_dir, "plot_lines")


LOAD_PLOT_FILE_SQL = rf"""
WITH {DUMP_PLOTS_CTE}
SELECT movie_id, regexp_replace(line, '^[ \t\n\r\f]*[^ \t\n\r\f]+[ \t\n\r\f]*', '') AS text
FROM dump_plots"""


def load_movie_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the tab-separated movie file into a typed table."""
    return _load_table(spark, tables_dir, "movie_lines")


def _cast_if_matches_sql(field: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract({field}, '^{pattern}$', 1) AS {sql_type})"


def _json_values_sql(field: str) -> str:
    json_expr = f"try_cast({field} AS JSON)"
    return f"""CASE WHEN json_type({json_expr}) = 'OBJECT'
                 AND list_has_all(['VARCHAR'], json_type({json_expr}, '$.*'))
            THEN list_sort(json_extract_string({json_expr}, '$.*')) END"""


_DATE_PATTERN = "([0-9]{4})(-[0-9]{2}){0,2}"
_DECIMAL_PATTERN = "([0-9]+([.][0-9]+)?)"

LOAD_MOVIE_FILE_SQL = f"""
WITH {DUMP_FIELDS_CTE}
SELECT f[1] AS id, f[3] AS title,
       {_cast_if_matches_sql("f[4]", _DATE_PATTERN, "INTEGER")} AS release_year,
       {_cast_if_matches_sql("f[5]", "([0-9]{1,18})", "BIGINT")} AS revenue,
       {_cast_if_matches_sql("f[6]", _DECIMAL_PATTERN, "DOUBLE")} AS runtime,
       {_json_values_sql("f[7]")} AS languages,
       {_json_values_sql("f[8]")} AS countries,
       {_json_values_sql("f[9]")} AS genres
FROM movie_fields WHERE len(f) >= 3"""


def load_character_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the tab-separated character file into a typed table."""
    return _load_table(spark, tables_dir, "character_lines")


LOAD_CHARACTER_FILE_SQL = f"""
WITH {DUMP_FIELDS_CTE}
SELECT f[1] AS id, f[9] AS actor, nullif(f[4], '') AS character_name,
       nullif(f[6], '') AS gender, nullif(f[13], '') AS actor_key,
       {_cast_if_matches_sql("f[5]", _DATE_PATTERN, "INTEGER")} AS birth_year,
       {_cast_if_matches_sql("f[7]", _DECIMAL_PATTERN, "DOUBLE")} AS height,
       {_cast_if_matches_sql("f[10]", "(-?[0-9]{1,9})", "INTEGER")} AS age
FROM character_fields WHERE len(f) >= 9"""


def cast_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report cast gender distribution and median age by country and decade from the raw files."""
    input_names = ["movie_lines", "character_lines"]
    dump = Dump.from_tables(Tables(spark, tables_dir), *input_names)
    return demographics.cast_demographics(
        *[read_lines(spark, dump.path(name)) for name in input_names]
    )


CAST_DEMOGRAPHICS_SQL = f"""
WITH {DUMP_FIELDS_CTE},
years AS (
    SELECT f[1] AS id, min({_cast_if_matches_sql("f[4]", _DATE_PATTERN, "INTEGER")}) // 10 * 10 AS decade
    FROM movie_fields GROUP BY id HAVING decade IS NOT NULL
),
countries AS (
    SELECT DISTINCT *
    FROM (SELECT f[1] AS id, unnest({_json_values_sql("f[8]")}) AS country FROM movie_fields)
),
parts AS (
    SELECT f[1] AS id, nullif(f[6], '') AS gender,
           {_cast_if_matches_sql("f[10]", "([0-9]{1,3})", "DOUBLE")} AS age
    FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM character_lines GROUP BY line)
    WHERE len(f) >= 9
)
SELECT country, decade, gender, count(*) AS n_roles,
       count(*) / sum(count(*)) OVER (PARTITION BY country, decade) AS role_share,
       median(age) AS median_age
FROM parts JOIN years USING (id) JOIN countries USING (id) GROUP BY country, decade, gender"""


def input_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines by file and validation result, quarantining any that would fail or join wrongly."""
    validation_results = quality.validate_lines(
        *map(Tables(spark, tables_dir).scan, PARSERS)
    )
    return quality.quarantine_invalid_lines(
        validation_results, scratch.create_scratch_dir(spark, "suspect-lines")
    )


INPUT_VALIDATION_REPORT_SQL = f"""
WITH {DUMP_FIELDS_CTE},
heads AS (
    SELECT regexp_extract(line, {TOKEN_PATTERN}) AS piece, regexp_extract(line, {WORD_PATTERN}) AS token
    FROM plot_lines
),
records AS (
    SELECT 'movie_lines' AS input_name, f[1] AS id, f[3] AS val FROM movie_fields
    UNION ALL SELECT 'character_lines', f[1], f[9] FROM character_fields
),
verdicts AS (
    SELECT 'plot_lines' AS input_name, CASE
        WHEN piece = '' THEN 'blank'
        WHEN piece SIMILAR TO '[+-]?[0-9]+' AND try_cast(piece AS BIGINT) NOTNULL THEN 'ok'
        WHEN token SIMILAR TO '[+]?[0-9]+' AND try_cast(token AS BIGINT) NOTNULL
            THEN 'punctuated_id'
        ELSE 'bad_id' END AS verdict
    FROM heads
    UNION ALL
    SELECT input_name, CASE
        WHEN val IS NULL THEN 'short'
        WHEN id NOT SIMILAR TO '[1-9][0-9]*' THEN 'odd_id'
        WHEN val = '' THEN 'empty_value'
        ELSE 'ok' END
    FROM records
)
SELECT input_name, verdict, count(*) AS n_lines FROM verdicts GROUP BY ALL"""


def unmatched_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ids in the dump that are missing a plot, title or cast."""
    return quality.find_unmatched_ids(*map(Tables(spark, tables_dir).scan, PARSERS))


UNMATCHED_MOVIE_IDS_SQL = f"""
WITH {DUMP_WORDS_CTE}, {TAGGED_UNION_CTE}
SELECT id, count(*) FILTER (tag = 0) AS n_plot_lines, count(*) FILTER (tag = 1) AS n_movie_lines,
       count(*) FILTER (tag = 2) AS n_character_lines
FROM (SELECT id, tag FROM tagged UNION ALL SELECT movie_id::VARCHAR, 0 FROM dump_tokens)
GROUP BY id HAVING count(DISTINCT tag) < 3"""


def stop_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many tokens each stop list entry removes and which entries can never match."""
    tables = Tables(spark, tables_dir)
    return quality.audit_stop_list(tables["stop_words"], tables["plots"])


STOP_LIST_AUDIT_SQL = f"""
WITH {PLOT_WORDS_CTE},
freqs AS (SELECT word, count(*) AS freq FROM plot_words GROUP BY word),
entries AS (
    SELECT word AS entry, count(*) AS times_listed,
           [lower(token) FOR token IN regexp_extract_all(word, {WORD_PATTERN})] AS meant
    FROM stop_words GROUP BY word
),
misses AS (
    SELECT entry, sum(freq)::BIGINT AS missed
    FROM (SELECT entry, unnest(list_distinct(meant)) AS word FROM entries)
    ANTI JOIN stop_words USING (word) JOIN freqs USING (word) GROUP BY entry
)
SELECT entry, times_listed, meant = [entry] AS can_match,
       coalesce(freq, 0) AS removed, coalesce(missed, 0) AS missed
FROM entries LEFT JOIN misses USING (entry) LEFT JOIN freqs ON word = entry"""
