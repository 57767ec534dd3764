"""Parquet table schemas, a reader for a directory of tables, and a writer with overwrite checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession

from plotlex import settings
from plotlex.operators.portions import repartition_by_range_if_large
from plotlex.sources import paths

# Explicit schemas avoid schema inference from file footers and are required for streaming reads.
SCHEMAS = {
    "plot_lines": "line string",
    "movie_lines": "line string",
    "character_lines": "line string",
    "stop_words": "word string",
    "plots": "plot_id bigint, movie_id bigint, text string, added_at timestamp",
    "movies": "movie_id bigint, title string, release_year int, genres array<string>",
    "credits": "movie_id bigint, character_name string, actor_id bigint, actor string",
    "plot_edits": (
        "edit_id bigint, plot_id bigint, movie_id bigint, text string,"
        " deleted boolean, edited_at timestamp"
    ),
    "saved_searches": "search_id bigint, terms string, without_terms string",
    "documents": "doc_id bigint, text string, lang string",
}

# Tables whose text is tokenized, mapped to the unique key (if any) to repartition by.
_TEXT_TABLES = {"plots": ["plot_id"], "documents": ["doc_id"], "plot_lines": []}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Tables:
    """A directory that stores each table as ``<name>.parquet``, either a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return paths.join(self.folder, f"{name}.parquet")

    def scan(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, repartitioning text tables as needed to use all cores."""
        return self.spread(name, self.scan(name))

    def spread(self, name: str, rows: DataFrame) -> DataFrame:
        """Repartition a text table if its file layout would leave most cores idle.

        Tokenizing costs far more than scanning, so the added parallelism is worth one shuffle.
        Large tables are returned unchanged.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        if name in _TEXT_TABLES and not self._fills(name, n_cores):
            return rows.repartition(n_cores, *_TEXT_TABLES[name])
        return rows

    def _fills(self, name: str, n_cores: int) -> bool:
        bytes_per_core = paths.get_size_bytes(self.spark, self.path(name)) / n_cores
        if bytes_per_core >= settings.REPARTITION_BYTES_PER_CORE.get(self.spark):
            return True
        if bytes_per_core < _MIN_SPLIT_BYTES:
            return False
        # Only splits that contain a row group have rows. Counting them reads no data columns.
        splits_df = self.scan(name).select(
            "_metadata.file_path", "_metadata.file_block_start"
        )
        return 2 * splits_df.distinct().count() > n_cores


def write_table(
    rows: DataFrame, path: str, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back.

    If ``order`` is given, both the files and the returned rows are sorted by it. See
    :func:`plotlex.sources.paths.check_safe_to_overwrite` for which paths are rejected.
    """
    paths.check_safe_to_overwrite(rows, path)
    output_df = (
        repartition_by_range_if_large(rows, *order).orderBy(*order) if order else rows
    )
    output_df.write.mode("overwrite").parquet(path)
    return read_in_order(
        rows.sparkSession.read.format("parquet").schema(rows.schema), path, order
    )


def read_in_order(
    reader: DataFrameReader,
    path: str,
    order: Sequence[Column | str],
    parse: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Read a directory that was written sorted by ``order``, preserving the sort order.

    Spark scans the largest files first, so a plain read loses the order. A small number of files
    are unioned in sequence, which avoids a shuffle. With more files, the data is sorted again.
    """
    full_df = reader.load(path)
    files = paths.list_input_files(full_df) if order else []
    if len(files) <= 1:
        return parse(full_df)
    if len(files) <= paths.FEW_FILES:
        return parse(reduce(lambda acc, df: acc.union(df), map(reader.load, files)))
    return repartition_by_range_if_large(parse(full_df), *order).orderBy(*order)
