"""Helpers for running Python functions over batches of texts.

Each helper passes the function a list of UTF-8 texts totaling about 1 MB, with nulls as empty
texts. This keeps a task's working arrays small regardless of Spark's Arrow batch size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotlex.llm.worker_memory import release_memory_after
from plotlex.sources.shipping import ship_package

Texts = list[bytes]

_SLICE_BYTES = 1 << 20

# The JVM and Python each hold several off-heap copies of a batch, so Spark's default of 64 MB
# costs hundreds of megabytes per task.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)

# Number of counters per shuffled segment.
_SEGMENT_SIZE = 1 << 14

# Each counting task shuffles a full counter array, so cap the number of tasks per core.
_COUNTING_TASKS_PER_CORE = 16


def text_bytes() -> Column:
    """Return the ``text`` column as binary, with nulls replaced by empty bytes."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, Texts]]:
    """Yield ``(start_row, texts)`` slices of about ``_SLICE_BYTES``, never splitting a text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    ):
        yield start, texts[start:stop].to_pylist()


def add_columns(
    docs: DataFrame, compute: Callable[[Texts], Sequence], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` returns with one value per text."""
    _configure_session(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in release_memory_after(batches):
            result_batches = [
                pa.record_batch(list(compute(text_slice)), schema=arrow_schema)
                for _, text_slice in iter_text_slices(texts)
            ]
            yield pa.concat_batches(result_batches).to_struct_array()

    temp_col = "_added"
    while temp_col in map(str.lower, docs.columns):
        temp_col += "_"
    # Mark the UDF nondeterministic, or Spark evaluates it again for a filter on its result.
    result_df = docs.withColumn(
        temp_col, compute_columns.asNondeterministic()(text_bytes())
    )
    return (
        result_df.drop(*output_schema.names).select("*", f"{temp_col}.*").drop(temp_col)
    )


def flat_map_texts(
    docs: DataFrame,
    compute: Callable[[Texts], Sequence],
    schema: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Map each text to zero or more rows with ``passthrough_cols`` and the ``schema`` columns.

    ``compute`` returns the index of each output row's source text, followed by the new columns.
    """
    _configure_session(docs.sparkSession)
    output_schema = StructType(
        [*docs.select(*passthrough_cols).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in release_memory_after(batches):
            texts, *passthrough_arrays = batch.columns
            for start, text_slice in iter_text_slices(texts):
                text_indices, *new_columns = compute(text_slice)
                row_indices = np.asarray(text_indices, dtype=np.int64) + start
                passthrough_values = [
                    column.take(row_indices) for column in passthrough_arrays
                ]
                yield pa.record_batch(
                    [*passthrough_values, *new_columns], schema=arrow_schema
                )

    return docs.select(text_bytes().alias("_text"), *passthrough_cols).mapInArrow(
        map_batches, output_schema
    )


def aggregate_counters(
    docs: DataFrame, accumulate: Callable[[Texts, np.ndarray], None], size: int
) -> np.ndarray:
    """Aggregate all documents into ``size`` counters using ``accumulate(texts, counters)``.

    Each task computes partial counts, which are shuffled and summed by segment. Only the totals
    are collected, so the amount of data sent to the driver does not depend on the corpus size.
    """
    spark = docs.sparkSession
    _configure_session(spark)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in release_memory_after(batches):
            for _, text_slice in iter_text_slices(batch[0]):
                accumulate(text_slice, counters)
        yield _serialize_segments(
            {
                start: counters[start : start + _SEGMENT_SIZE]
                for start in range(0, size, _SEGMENT_SIZE)
            }
        )

    schema = "start bigint, size bigint, counts binary"
    n_tasks = _COUNTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    partial_df = (
        docs.select(text_bytes().alias("text"))
        .coalesce(n_tasks)
        .mapInArrow(count_partition, schema)
    )
    totals = np.zeros(size, np.int64)
    for row in (
        partial_df.repartition("start").mapInArrow(_sum_segments, schema).collect()
    ):
        totals[row.start : row.start + row.size] = _deserialize_counts(
            row.size, row.counts
        )
    return totals


def rows_to_columns(rows: Sequence[tuple], n_columns: int) -> list:
    """Transpose rows into columns, returning ``n_columns`` empty lists if there are no rows."""
    return [list(column) for column in zip(*rows)] or [[] for _ in range(n_columns)]


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors, and use a small Arrow batch size unless one is already set."""
    ship_package(spark)
    key, default_bytes = _BATCH_BYTES_CONF
    spark.conf.set(key, spark.conf.get(key, default_bytes))


def _sum_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, size, counts in zip(*batch.to_pydict().values()):
            sums[start] = sums.get(start, 0) + _deserialize_counts(size, counts)
    yield _serialize_segments(sums)


def _serialize_segments(segments: dict[int, np.ndarray]) -> pa.RecordBatch:
    rows = [
        (start, len(counts), pa.compress(counts, "zstd", asbytes=True))
        for start, counts in segments.items()
        if counts.any()
    ]
    arrow_schema = pa.schema(
        {"start": pa.int64(), "size": pa.int64(), "counts": pa.binary()}
    )
    return pa.record_batch(rows_to_columns(rows, 3), schema=arrow_schema)


def _deserialize_counts(size: int, counts: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts, 8 * size, "zstd"), np.int64)
