"""Meetings of many rows with many rows per key, cut into tiles of bounded size.

A key with many rows on both sides is small going in and huge coming out, so no check of input
sizes would notice it. Each side's rows are hashed by their ids into blocks, and each pair of blocks
is a tile. Two rows of a key share exactly one tile, so no meeting is lost or repeated.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotlex import settings
from plotlex.operators.counts import sum_by_key, union_by_name
from plotlex.operators.skew import broadcast_or_salted_join
from plotlex.sources.scratch import Stored
from plotlex.sources.shipping import ship_package

TILE_COLUMNS = ("_row", "_column")

# The results of small tiles are sent back together, from this many rows.
_RESULT_ROWS = 10_000


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_id: str,
    right_id: str,
    side: int,
    weight: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both tables with the ``TILE`` columns. Both are read twice, the first time right now.

    A block has about ``side`` rows, or that much of ``weight``, a column of both tables. The block
    counts of all crowded keys are a table, however many such keys there are.
    """

    def n_blocks(axis: str) -> Column:
        return F.greatest(F.ceil(F.col(f"{axis}_size") / side), F.lit(1))

    row, column = TILE_COLUMNS
    load = F.least(weight, F.lit(side)) if weight else F.lit(1)
    sizes = sum_by_key(
        keys,
        left.select(*keys, load.alias(f"{row}_size")),
        right.select(*keys, load.alias(f"{column}_size")),
    )
    crowded = Stored(sizes.where(n_blocks(row) * n_blocks(column) > 1))

    def tiled(rows: DataFrame, row_id: str, own: str, other: str) -> DataFrame:
        if not crowded.count:
            return rows.withColumns({row: F.lit(0), column: F.lit(0)})
        sized = broadcast_or_salted_join(
            rows,
            crowded.rows,
            keys[0],
            "left",
            at_most=crowded.count,
            spread_by=row_id,
            also_on=keys[1:],
        )
        return (
            sized.withColumn(own, F.pmod(F.xxhash64(row_id), n_blocks(own)))
            .withColumn(other, F.explode(F.sequence(F.lit(0), n_blocks(other) - 1)))
            .select(*rows.columns, *TILE_COLUMNS)
        )

    return tiled(left, left_id, row, column), tiled(right, right_id, column, row)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str
) -> DataFrame:
    """An inner join in which each of the :func:`tiles` of a crowded key is a key of its own."""
    side = math.isqrt(settings.HOT_KEY_ROWS.get(left.sparkSession))
    rows, columns = (
        _repartition_tiles(one, keys)
        for one in assign_tiles(left, right, keys, left_id, right_id, side)
    )
    return rows.join(columns.hint("merge"), [*keys, *TILE_COLUMNS]).drop(*TILE_COLUMNS)


def map_tiles(
    sides: tuple[DataFrame, DataFrame],
    keys: list[str],
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], Sequence | None],
    schema: str,
) -> DataFrame:
    """Call ``compare`` with the left and right rows of each of the :func:`tiles` that has both.

    It returns the columns of ``schema``, or None. Pairs exist only inside it, never as rows, and
    a task holds one tile at a time.
    """
    ship_package(sides[0].sparkSession)
    result = to_arrow_schema(StructType.fromDDL(schema))
    order = [*keys, *TILE_COLUMNS, "_side"]

    def compare_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0
        for _, runs in groupby(
            _iter_key_runs(batches, order), key=lambda run: run[0][:-1]
        ):
            parts = [], []
            for key, rows in runs:
                parts[key[-1]].append(rows)
            if (
                all(parts)
                and (found := compare(*map(pa.concat_batches, parts))) is not None
            ):
                waiting.append(pa.record_batch(list(found), schema=result))
                n_waiting += waiting[-1].num_rows
            if n_waiting >= _RESULT_ROWS:
                yield pa.concat_batches(waiting)
                waiting, n_waiting = [], 0
        if waiting:
            yield pa.concat_batches(waiting)

    both = union_by_name(
        *[rows.withColumn("_side", F.lit(n)) for n, rows in enumerate(sides)]
    )
    return (
        _repartition_tiles(both, keys)
        .sortWithinPartitions(*order)
        .mapInArrow(compare_all, schema)
    )


def _repartition_tiles(rows: DataFrame, keys: list[str]) -> DataFrame:
    """A stated partition count keeps adaptive execution from merging tiles by their small input."""
    return rows.repartition(
        settings.get_shuffle_partitions(rows.sparkSession), *keys, *TILE_COLUMNS
    )


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], names: list[str]
) -> Iterator[tuple]:
    """``(key, rows)`` for each stretch of a batch whose rows agree in the named columns."""
    for batch in filter(len, batches):
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in names]
        changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        for start, stop in pairwise([0, *(np.flatnonzero(changes) + 1), len(batch)]):
            yield tuple(column[start] for column in columns), batch.slice(
                start, stop - start
            )
