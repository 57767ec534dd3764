"""Read and write UTF-8 text with one tab-separated record per line, without header or quoting.

Spark's CSV reader and writer are unsuitable because quotes and backslashes are literal data.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from plotlex.sources import paths, scratch
from plotlex.sources.tables import read_in_order

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of part files, as one ``line`` per row."""
    paths.require_inputs_exist(spark, path)
    return spark.read.text(path).toDF("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, line)``, numbered from 1 across part files in name order.

    Lines are numbered within each file split in parallel. The global running sum that computes
    each split's starting offset processes only one row per split.
    """
    paths.require_inputs_exist(spark, path)
    split_keys = ["file", "first_byte"]
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("first_byte"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    lines_before = F.sum("count").over(Window.orderBy(*split_keys)) - F.col("count")
    split_offsets = (
        lines.groupBy(*split_keys)
        .count()
        .select(*split_keys, lines_before.alias("lines_before"))
    )
    line_no_in_split = F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("row_id")
    )
    return lines.join(split_offsets, split_keys).select(
        (F.col("lines_before") + line_no_in_split).alias("line_no"), "line"
    )


def read_records(
    spark: SparkSession, path: str, schema: str, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Read the output of :func:`write_lines` using a ``schema`` of string and integer columns.

    The last column takes the rest of the line. A missing field or an invalid integer fails the
    job, even if the caller drops that column. If the lines were written with ``order``, pass the
    same value here to preserve that order.
    """
    columns = StructType.fromDDL(schema).fields
    values = []
    for position, column in enumerate(columns):
        value = F.get("fields", position)
        if column.dataType != StringType():
            # A cast alone would accept a number with leading or trailing whitespace.
            only_digits = F.ltrim(value, F.lit("+-0123456789")) == ""
            value = F.when(only_digits, value).try_cast(column.dataType)
        values.append(value.alias(column.name))
    is_valid = reduce(and_, [F.col(column.name).isNotNull() for column in columns])
    error_message = F.concat(
        F.lit(f"expected ({schema}) in {path} but found: "), F.col("_line")
    )

    def parse(lines: DataFrame) -> DataFrame:
        # Generators block predicate pushdown of the check, which would parse each line again.
        fields = F.explode(F.array(F.split("_line", "\t", len(columns))))
        split_lines = lines.toDF("_line").select("_line", fields.alias("fields"))
        records = split_lines.select("_line", F.inline(F.array(F.struct(*values))))
        return records.filter(
            F.when(is_valid, True).otherwise(F.raise_error(error_message))
        ).drop("_line")

    paths.require_inputs_exist(spark, path)
    return read_in_order(spark.read.format("text"), path, order, parse)


def read_counts(spark: SparkSession, path: str, per_movie: bool = False) -> DataFrame:
    """Read saved ``(word, freq)`` lines or, with ``per_movie``, ``(word, movie_id, tf)``."""
    count_schema = "movie_id bigint, tf bigint" if per_movie else "freq bigint"
    return read_records(spark, path, f"word string, {count_schema}")


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop list as distinct ``word`` rows. Entries are neither trimmed nor lowercased."""
    return read_lines(spark, path).toDF("word").distinct()


def write_lines(
    rows: DataFrame,
    path: str,
    order: Sequence[Column | str] = (),
    single_file: bool = False,
) -> int:
    """Write rows as tab-separated lines, overwriting any previous output; return the line count.

    Nulls become empty fields. With ``order``, the output is globally sorted across part files in
    name order. With ``single_file``, sorting and formatting still run in parallel and only the
    final copy runs in a single task. A row that fails :func:`is_line_serializable` fails the job.
    See :func:`plotlex.sources.paths.check_safe_to_overwrite` for the paths that are rejected.
    """
    paths.check_safe_to_overwrite(rows, path)
    line = F.concat_ws("\t", *_to_string_columns(rows))
    error = F.raise_error(F.concat(F.lit("a field would break its line: "), line))
    validated_line = F.when(is_line_serializable(rows), line).otherwise(error)
    lines = (rows.orderBy(*order) if order else rows).select(
        validated_line.alias("line")
    )
    if single_file:
        lines = _concat_sorted_partitions(lines) if order else lines.repartition(1)
    observation = Observation()
    observed = lines.observe(observation, F.count("*").alias("lines"))
    _escape_leading_bom(observed).write.mode("overwrite").text(path)
    return observation.get["lines"]


def is_line_serializable(rows: DataFrame) -> Column:
    """Check that a row round-trips: no field contains CR or LF, and only the last may have tabs."""
    delimiter_checks = [
        field.contains(delimiter)
        for column, field in zip(rows.schema, _to_string_columns(rows))
        if not isinstance(column.dataType, NumericType)
        for delimiter in ("\r\n" if column.name == rows.columns[-1] else "\r\n\t")
    ]
    return ~reduce(or_, delimiter_checks, F.lit(False))


def _to_string_columns(df: DataFrame) -> list[Column]:
    return [F.coalesce(df[name].cast("string"), F.lit("")) for name in df.columns]


def _concat_sorted_partitions(lines: DataFrame) -> DataFrame:
    """Checkpoint sorted partitions in parallel, then coalesce them in order into one partition.

    Spark does not guarantee the order in which it reads them, so each line's position is validated
    against the partition offsets and an out-of-order read fails the job.
    """
    row_id = F.monotonically_increasing_id()
    checkpointed = scratch.checkpoint(
        lines.select("line", F.spark_partition_id().alias("part"))
    )
    sizes = dict(checkpointed.groupBy("part").count().collect())
    end_offsets = list(
        accumulate(sizes.get(part, 0) for part in range(max(sizes, default=0) + 1))
    )
    bounds = F.lit([0, *end_offsets]).cast("array<bigint>")
    is_in_order = F.col("place").between(
        bounds[F.col("part")], bounds[F.col("part") + 1] - 1
    )
    line = F.when(is_in_order, F.col("line")).otherwise(
        F.raise_error("parts were read out of order")
    )
    return (
        checkpointed.coalesce(1).withColumn("place", row_id).select(line.alias("line"))
    )


def _escape_leading_bom(lines: DataFrame) -> DataFrame:
    """Double a U+FEFF in the data at the start of a file, since readers strip one as a BOM."""
    is_first_line = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    needs_escape = is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK)
    escaped = F.concat(F.lit(_BYTE_ORDER_MARK), "line")
    return lines.select(
        F.when(needs_escape, escaped).otherwise(F.col("line")).alias("line")
    )
