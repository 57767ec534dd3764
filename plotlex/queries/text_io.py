"""Queries that run each text reader and the writer in isolation over a full table."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.operators.counts import word_frequencies
from plotlex.queries.loading import LOAD_PLOT_FILE_SQL
from plotlex.queries.shared_sql import PLOT_WORDS_CTE, TAGGED_UNION_CTE
from plotlex.sources import dump, lines, scratch
from plotlex.sources.tables import Tables, write_table


def _export_dump_file(spark: SparkSession, tables_dir: str, table_name: str) -> str:
    return dump.Dump.from_tables(Tables(spark, tables_dir), table_name).path(table_name)


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the plot file's part files as one row per line."""
    return lines.read_lines(spark, _export_dump_file(spark, tables_dir, "plot_lines"))


READ_LINES_SQL = "SELECT line FROM plot_lines"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the plot file's well-formed lines into id and text columns."""
    return dump.read_documents(
        spark, _export_dump_file(spark, tables_dir, "plot_lines")
    ).rows()


READ_DOCUMENTS_SQL = LOAD_PLOT_FILE_SQL


def read_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the id and actor fields from the character file by position."""
    path = _export_dump_file(spark, tables_dir, "character_lines")
    return dump.read_tsv(spark, path, dump.ACTOR_FIELDS).rows()


READ_TSV_SQL = f"""
WITH {TAGGED_UNION_CTE}
SELECT id, val AS actor FROM tagged WHERE tag = 2"""


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stop word file and return each distinct entry with its frequency in the plots."""
    stop_words = lines.read_stop_words(
        spark, _export_dump_file(spark, tables_dir, "stop_words")
    )
    frequencies = word_frequencies(Tables(spark, tables_dir)["plots"])
    stop_word_frequencies = frequencies.join(stop_words, "word", "left_semi")
    return stop_words.join(stop_word_frequencies, "word", "left").fillna(0, ["freq"])


READ_STOP_WORDS_SQL = f"""
WITH {PLOT_WORDS_CTE}
SELECT word, count(pos) AS freq
FROM (SELECT DISTINCT word FROM stop_words) LEFT JOIN plot_words USING (word) GROUP BY word"""


def write_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the credits as unquoted tab-separated lines, and return those lines.

    Credits whose names would corrupt the line format are written to a quarantine table.
    """
    credits = Tables(spark, tables_dir)["credits"]
    output_dir = scratch.create_scratch_dir(spark, "credits")
    write_table(
        credits.filter(~lines.is_line_serializable(credits)),
        scratch.create_scratch_dir(spark, "quarantine"),
    )
    lines.write_lines(credits.filter(lines.is_line_serializable(credits)), output_dir)
    return lines.read_lines(spark, output_dir)


WRITE_LINES_SQL = r"""
SELECT concat(movie_id, chr(9), character_name, chr(9), actor_id, chr(9), actor) AS line
FROM credits
WHERE NOT regexp_matches(line, '[\r\n]') AND NOT contains(coalesce(character_name, ''), chr(9))"""


def write_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the plots' vocabulary to a single file sorted by word, and return its numbered lines."""
    output_dir = scratch.create_scratch_dir(spark, "vocabulary")
    frequencies = word_frequencies(Tables(spark, tables_dir)["plots"])
    lines.write_lines(frequencies, output_dir, ["word"], single_file=True)
    return lines.read_numbered_lines(spark, output_dir)


WRITE_SINGLE_FILE_SQL = f"""
WITH {PLOT_WORDS_CTE}
SELECT row_number() OVER (ORDER BY word) AS line_no, word || chr(9) || count(*) AS line
FROM plot_words GROUP BY word"""
