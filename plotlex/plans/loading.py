"""Load the dump's raw files into typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.plans.file_jobs import output_folder, quarantine_folder
from plotlex.sources.dump import Dump, parse_characters, parse_movies, parse_plots
from plotlex.sources.lines import read_lines
from plotlex.sources.tables import write_table

PARSERS = {
    "plot_lines": parse_plots,
    "movie_lines": parse_movies,
    "character_lines": parse_characters,
}


def load_file(
    spark: SparkSession, base: str, input_name: str, output: str, strict: bool = False
) -> DataFrame:
    """Parse the file ``input_name`` into the table ``<base>/<output>`` and return that table.

    Every input line is either loaded or quarantined. A ``strict`` load fails on malformed lines
    and leaves any existing table unchanged.
    """
    dump = Dump(base)
    output_path = output_folder(spark, dump, output)
    parsed = PARSERS[input_name](read_lines(spark, dump.path(input_name)))
    parsed.quarantine(quarantine_folder(dump, output, input_name), strict)
    return write_table(parsed.rows(), output_path)
