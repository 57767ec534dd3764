"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution cannot split a skewed join whose other side is an aggregate on the same
key. That is the common case here, as rows are joined to per-word, per-movie or per-actor data. Hot
keys are therefore detected up front and salted. No rows are dropped; results match a plain join.

* :func:`salted_join`: join a large table to a lookup with few rows per key.
* :func:`broadcast_or_salted_join`: the same, when the caller knows the lookup's row count.
* :func:`join_stored`: the same, when the lookup is a materialized table.
* :func:`with_group_totals`: join rows to aggregates over their own key.

For many-to-many joins, see :mod:`plotlex.operators.tiles`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.sources import paths
from plotlex.sources.scratch import Stored

# Maximum number of hot keys inlined in the query plan as literals. Larger sets use a join.
_LISTED_HOT_KEYS = 1000

# Enough salt values to hash evenly across a small number of partitions.
_MIN_SALTS = 32

# Approximate size of a narrow row in a Parquet file.
_BYTES_PER_ROW = 16

HotKeys = Sequence | Stored


def find_hot_keys(
    rows: DataFrame,
    key: str,
    weight: Column | str | int = 1,
    limit: settings.Setting = settings.HOT_KEY_ROWS,
) -> HotKeys:
    """Return the ``key`` values with too many rows for one task, as a list or, if many, a table.

    ``weight`` is the number of rows each input row represents, so a small or cheap table can act
    as a proxy for a large one. Triggers a Spark job unless the weight is constant and the weighted
    input files of ``rows`` fit in one task. A weight in another unit needs a matching ``limit``.
    """
    threshold = limit.get(rows.sparkSession)
    is_constant = isinstance(weight, int)
    if is_constant and paths.is_input_smaller_than(
        rows, threshold * _BYTES_PER_ROW // weight
    ):
        return []
    weight_col = F.lit(weight) if is_constant else weight
    sizes_df = (
        rows.groupBy(key)
        .agg(F.sum(weight_col).alias("_size"))
        .filter(F.col("_size") > threshold)
    )
    top_keys = [
        row[key]
        for row in sizes_df.orderBy(F.desc("_size"), key).take(_LISTED_HOT_KEYS + 1)
    ]
    return (
        top_keys if len(top_keys) <= _LISTED_HOT_KEYS else Stored(sizes_df.select(key))
    )


def split_by_hot_keys(
    rows: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a hot ``key`` and the rest."""
    flagged_df = _with_salt_count(rows, key, hot, 2)
    return flagged_df.filter("_salt > 1").drop("_salt"), flagged_df.filter(
        "_salt = 1"
    ).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join on ``key`` and ``also_on``, salting hot keys to distribute their rows across tasks.

    ``spread_by`` is a column of ``rows`` that varies within a key. The salt is its hash, so it is
    deterministic across task retries. A hot key's ``lookup`` rows are replicated for every salt,
    so ``how`` must not keep unmatched lookup rows. ``hot`` is computed from ``rows`` if omitted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, [key, *also_on], how)
    # Additional join keys already reduce skew, and imply more lookup rows to replicate.
    n_salts = max(
        0 if also_on else settings.get_shuffle_partitions(rows.sparkSession), _MIN_SALTS
    )
    left_df, right_df = (
        _with_salt_count(df, key, hot, n_salts) for df in (rows, lookup)
    )
    salted_df = left_df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.col("_salt")).cast("int")
    )
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
    )
    return salted_df.join(replicated_df, [key, *also_on, "_salt"], how).drop("_salt")


def _with_salt_count(
    rows: DataFrame, key: str, hot: HotKeys, n_salts: int
) -> DataFrame:
    """Add ``_salt``, the number of salt values for the row's key."""
    if isinstance(hot, Stored):
        hot_keys_df = hot.rows.toDF("_hot")
        # Each hot key represents a full task of rows, so this only fails with trillions of rows.
        if hot.count <= settings.BROADCAST_ROWS.get(rows.sparkSession):
            hot_keys_df = F.broadcast(hot_keys_df)
        rows = rows.join(hot_keys_df, F.col(key) == F.col("_hot"), "left")
        is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    else:
        is_hot = F.col(key).isin([value for value in hot if value is not None])
        if None in hot:
            is_hot |= F.col(key).isNull()
    return rows.withColumn("_salt", F.when(is_hot, n_salts).otherwise(1)).drop("_hot")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    at_most: int,
    spread_by: str,
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join a lookup of fixed-width rows whose row count is bounded by ``at_most``.

    A small lookup is broadcast to avoid shuffling ``rows``. Otherwise, this falls back to
    :func:`salted_join`.
    """
    if at_most <= settings.BROADCAST_ROWS.get(rows.sparkSession):
        return rows.join(F.broadcast(lookup), [key, *also_on], how)
    return salted_join(
        rows, lookup, key, how, spread_by=spread_by, hot=hot, also_on=also_on
    )


def hashed(lookup: DataFrame) -> DataFrame:
    """Hint a narrow materialized lookup for a broadcast join if small, else a shuffle hash join.

    The large side is then streamed. Without the hint, Spark would sort it in each task's memory.
    """
    is_small = lookup.count() <= settings.BROADCAST_ROWS.get(lookup.sparkSession)
    return lookup.hint("broadcast" if is_small else "shuffle_hash")


def join_stored(
    rows: DataFrame, lookup: Stored, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Run :func:`broadcast_or_salted_join` with a materialized table keyed by its first column."""
    lookup_df = lookup.rows.toDF(key, *lookup.rows.columns[1:])
    return broadcast_or_salted_join(
        rows, lookup_df, key, how, at_most=lookup.count, spread_by=spread_by
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    *agg_exprs: Column,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row without a window, which would use one task per key.

    ``rows`` is scanned twice, so it should map one-to-one to a materialized table. If that table
    is small, the aggregates are also small and are broadcast.
    """
    totals_df = rows.groupBy(key).agg(*agg_exprs)
    if paths.is_input_smaller_than(
        rows, settings.BROADCAST_ROWS.get(rows.sparkSession) * _BYTES_PER_ROW
    ):
        return rows.join(F.broadcast(totals_df), key)
    return salted_join(rows, totals_df, key, spread_by=spread_by, hot=hot)
