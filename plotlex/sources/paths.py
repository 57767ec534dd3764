"""Path and file utilities backed by the same Hadoop file system that Spark uses."""

import os
import posixpath
import re
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from plotlex.errors import MissingInputError, UnsafeOutputError

# Maximum number of files whose metadata is worth fetching individually.
FEW_FILES = 64

# Entries allowed in a job's output directory: part files, markers, a receipt, and their checksums.
_OUTPUT_ENTRY = re.compile(
    r"\.?(part-([mr]-)?\d+([-.].*)?|_SUCCESS|_temporary|_receipt\.json)(\.crc)?"
)


def join(base: str, *names: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(base).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds since the Unix epoch."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Summarize a path's file count, size and latest modification time for change detection."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = [
        (entry.getLen(), entry.getModificationTime())
        for entry in fs.listStatus(hadoop_path)
    ]
    size = sum(length for length, _ in entries)
    last_modified = max((mtime for _, mtime in entries), default=0)
    return f"{len(entries)} files, {size} bytes, changed at {last_modified}"


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it exists. An empty file serves as an atomic marker."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file, failing if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def require_inputs_exist(spark: SparkSession, *inputs: str) -> None:
    """Raise if any input does not exist, listing all missing paths."""
    missing = [path for path in inputs if not exists(spark, path)]
    if missing:
        raise MissingInputError(f"missing input: {', '.join(missing)}")


def list_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files, sorted by name."""
    return sorted(unquote(uri) for uri in df.inputFiles())


def is_input_smaller_than(df: DataFrame, size: int) -> bool:
    """Return whether a DataFrame has 1 to ``FEW_FILES`` input files, under ``size`` bytes total."""
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= FEW_FILES:
        return False
    return sum(get_size_bytes(df.sparkSession, unquote(file)) for file in files) < size


def estimate_input_size(df: DataFrame) -> int:
    """Estimate a DataFrame's input size in bytes, sampling the files if there are many."""
    files = df._jdf.inputFiles()
    n_files = len(files)
    sample_indices = range(0, n_files, n_files // FEW_FILES + 1)
    sample_bytes = sum(
        get_size_bytes(df.sparkSession, unquote(files[i])) for i in sample_indices
    )
    return sample_bytes * n_files // max(len(sample_indices), 1)


def check_safe_to_overwrite(df: DataFrame, output: str) -> None:
    """Raise unless ``output`` can be safely overwritten with ``df``.

    The path must be absent, an empty directory, or a directory containing only a previous job's
    complete or partial output. It must not contain any input file of ``df``.
    """
    spark = df.sparkSession
    entries = names_in(spark, output)
    if not entries:
        return
    # Files in the same directory are overwritten together, so checking one per directory is enough.
    file_by_dir = {posixpath.dirname(file): file for file in list_input_files(df)}
    check_no_overlap(spark, output, file_by_dir.values())
    if is_file(spark, output) or not all(map(_OUTPUT_ENTRY.fullmatch, entries)):
        raise UnsafeOutputError(f"{output} exists and is not the output of a job")


def check_no_overlap(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Raise if ``output`` equals, contains or is nested under any input path."""
    target = _canonicalize_path(spark, output)
    for path in inputs:
        source = _canonicalize_path(spark, path)
        if source.startswith(target) or target.startswith(source):
            raise UnsafeOutputError(f"output {output} overlaps input {path}")


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the canonical URI with a trailing slash, so a prefix match implies containment."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toString()
    if uri.startswith("file:"):
        uri = "file:" + os.path.realpath(uri.removeprefix("file:"))
    return uri.rstrip("/") + "/"
