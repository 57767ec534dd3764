"""End-to-end file job queries: write raw lines as text files, run the job and read its output."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.operators.counts import word_frequencies
from plotlex.plans import file_jobs, saved_counts
from plotlex.plans.batch import run_batch
from plotlex.queries.shared_sql import (
    DUMP_PLOTS_CTE,
    DUMP_WORDS_CTE,
    PLOT_WORDS_CTE,
    POSTINGS_EXPR,
    TAGGED_UNION_CTE,
)
from plotlex.sources import paths, scratch
from plotlex.sources.dump import FILE_NAMES, Dump
from plotlex.sources.lines import read_numbered_lines, write_lines
from plotlex.sources.tables import Tables


def _run_job(job: file_jobs.FileJob, spark: SparkSession, tables_dir: str) -> DataFrame:
    dump = Dump.from_tables(Tables(spark, tables_dir), *job.inputs)
    job.run(spark, dump.base, job.name)
    return job.read_output(spark, dump.base, job.name)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all words in the plot file, excluding ids."""
    return _run_job(file_jobs.WORD_COUNT, spark, tables_dir)


WORD_COUNT_SQL = f"""
WITH {DUMP_PLOTS_CTE}
SELECT coalesce(sum(len(pieces) - 1), 0)::BIGINT AS total_words FROM dump_plots"""


def word_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every word in the plot file by frequency."""
    return _run_job(file_jobs.WORD_FREQ, spark, tables_dir)


WORD_FREQ_SQL = f"""
WITH {DUMP_WORDS_CTE}
SELECT word, count(*) AS freq FROM dump_words GROUP BY word
ORDER BY freq DESC, word"""


def word_freq_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the plot file's words by frequency, excluding stop words."""
    return _run_job(file_jobs.WORD_FREQ_STOP, spark, tables_dir)


WORD_FREQ_STOP_SQL = f"""
WITH {DUMP_WORDS_CTE}
SELECT word, count(*) AS freq FROM dump_words ANTI JOIN stop_words USING (word) GROUP BY word
ORDER BY freq DESC, word"""


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the plot file's inverted index, mapping each word to movies and term frequencies."""
    return _run_job(file_jobs.INVERTED_INDEX, spark, tables_dir)


INVERTED_INDEX_SQL = f"""
WITH {DUMP_WORDS_CTE}
SELECT word, {POSTINGS_EXPR} FROM dump_counts GROUP BY word
ORDER BY word"""


def inverted_index_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the plot file's inverted index, excluding stop words."""
    return _run_job(file_jobs.INVERTED_INDEX.with_stop_list(), spark, tables_dir)


INVERTED_INDEX_STOP_SQL = f"""
WITH {DUMP_WORDS_CTE}
SELECT word, {POSTINGS_EXPR} FROM dump_counts ANTI JOIN stop_words USING (word) GROUP BY word
ORDER BY word"""


def title_cast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give each id of the movie and character files one line with its titles and cast."""
    return _run_job(file_jobs.TITLE_CAST_JOIN, spark, tables_dir)


TITLE_CAST_JOIN_SQL = f"""
WITH {TAGGED_UNION_CTE}
SELECT id, string_agg(val, ',' ORDER BY tag, val) AS joined FROM tagged GROUP BY id
ORDER BY id"""


def word_freq_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word ranking to a single sorted file and return its lines with line numbers."""
    job = file_jobs.WORD_FREQ
    dump = Dump.from_tables(Tables(spark, tables_dir), *job.inputs)
    job.run(spark, dump.base, job.name, single_file=True)
    return read_numbered_lines(spark, paths.join(dump.base, job.name))


WORD_FREQ_SINGLE_FILE_SQL = f"""
SELECT row_number() OVER (ORDER BY freq DESC, word) AS line_no, word || chr(9) || freq AS line
FROM ({WORD_FREQ_SQL}
)"""


def rank_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the dump and catalogue word counts to files, then rank words by combined frequency."""
    tables = Tables(spark, tables_dir)
    output_dir = scratch.create_scratch_dir(spark, "counts")
    corpora = {
        "dump_freq": file_jobs.parse_plots_for_words(tables["plot_lines"]).rows(),
        "catalogue_freq": tables["plots"],
    }
    count_paths = {column: paths.join(output_dir, column) for column in corpora}
    for column, plots in corpora.items():
        write_lines(word_frequencies(plots), count_paths[column])
    return saved_counts.rank_saved_counts(spark, count_paths)


RANK_SAVED_COUNTS_SQL = f"""
WITH {DUMP_WORDS_CTE}, {PLOT_WORDS_CTE}
SELECT word, count(*) FILTER (in_dump) AS dump_freq,
       count(*) FILTER (NOT in_dump) AS catalogue_freq, count(*) AS freq
FROM (SELECT word, true AS in_dump FROM dump_words UNION ALL SELECT word, false FROM plot_words)
GROUP BY word
ORDER BY freq DESC, word"""


def index_from_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index in two stages, with the second reading only the saved term frequencies."""
    dump = Dump.from_tables(Tables(spark, tables_dir), "plot_lines")
    saved_counts.StagedIndexBuild(spark, dump.base, "index").count()
    # Simulate a restart with a new instance, which must locate the saved counts on its own.
    saved_counts.StagedIndexBuild(spark, dump.base, "index").finish()
    return file_jobs.INVERTED_INDEX.read_output(spark, dump.base, "index")


INDEX_FROM_SAVED_COUNTS_SQL = INVERTED_INDEX_SQL


def run_all_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five file jobs as a restartable batch and report input and output line counts."""
    return run_batch(
        spark, Dump.from_tables(Tables(spark, tables_dir), *FILE_NAMES).base
    )


RUN_ALL_JOBS_SQL = f"""
WITH {DUMP_PLOTS_CTE}, {DUMP_WORDS_CTE}, {TAGGED_UNION_CTE},
n AS (
    SELECT (SELECT count(*) FROM plot_lines) AS plot_lines,
           (SELECT count(*) FROM dump_plots) AS plain_ids,
           (SELECT count(*) FROM dump_tokens) AS any_ids,
           (SELECT count(DISTINCT word) FROM dump_words) AS words,
           (SELECT count(DISTINCT word) FROM dump_words ANTI JOIN stop_words USING (word)) AS kept,
           (SELECT count(*) FROM movie_lines) + (SELECT count(*) FROM character_lines) AS records,
           (SELECT count(*) FROM tagged) AS complete,
           (SELECT count(DISTINCT id) FROM tagged) AS ids
)
SELECT 'word_count' AS job, plot_lines AS lines_read,
       plot_lines - plain_ids AS lines_malformed, 1::BIGINT AS lines_written FROM n
UNION ALL SELECT 'word_freq', plot_lines, plot_lines - any_ids, words FROM n
UNION ALL SELECT 'word_freq_stop', plot_lines, plot_lines - any_ids, kept FROM n
UNION ALL SELECT 'inverted_index', plot_lines, plot_lines - any_ids, words FROM n
UNION ALL SELECT 'title_cast_join', records, records - complete, ids FROM n"""
