"""File sources for Structured Streaming."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

from plotlex.sources import paths
from plotlex.sources.tables import SCHEMAS

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at ``path`` with the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(_to_stream_source_path(spark, path))


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the text files at ``path`` as one ``line`` per row."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(_to_stream_source_path(spark, path)).toDF("line")


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since file streams require a directory or glob."""
    paths.require_inputs_exist(spark, path)
    if not paths.is_file(spark, path):
        return path
    parent_dir, filename = posixpath.split(path)
    return posixpath.join(
        parent_dir, "{" + re.sub(r"([\\{}\[\]*?,])", r"\\\1", filename) + "}"
    )
