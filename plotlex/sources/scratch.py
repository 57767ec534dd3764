"""Intermediate results stored in the cluster's shared directory, so they survive executor loss.

The directory is set by ``spark.checkpoint.dir``, which is optional only in local mode.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plotlex.errors import NoSharedFolderError
from plotlex.sources import paths

_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Temporary tables registered in the innermost :func:`working_tables` block.
_temp_tables: ContextVar[list["Stored | Pinned"]] = ContextVar("working_tables")

_checkpoint_dir_lock = threading.Lock()


class ManagedDir:
    """A new, uniquely named directory. This package never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = paths.join(parent, f"{label}-{uuid.uuid4().hex}")
        self._fs, self._location = paths.resolve_hadoop_path(spark, self.path)
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)


def get_app_scratch_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise NoSharedFolderError(
                "set spark.checkpoint.dir to a folder that executors share"
            )
        root = Path(tempfile.gettempdir()).as_uri()
    return paths.join(root, f"plotlex-{sc.applicationId}")


def _temporary(spark: SparkSession, label: str) -> ManagedDir:
    temp_dir = ManagedDir(spark, get_app_scratch_dir(spark), label)
    temp_dir.remove_at_exit()
    return temp_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return _temporary(spark, label).path


class Stored:
    """An intermediate result materialized as a Parquet table in the shared directory.

    Unlike a checkpoint, a table supports column pruning and gives the planner accurate size
    statistics. ``count`` and the aggregates in ``measures`` are collected during the write.
    """

    def __init__(self, df: DataFrame, **measures: Column):
        spark = df.sparkSession
        self._folder = _temporary(spark, "table")
        self.path = self._folder.path
        _temp_tables.get([]).append(self)
        observation = Observation()
        metric_cols = [measure.alias(name) for name, measure in measures.items()]
        observed_df = df.observe(observation, F.count("*").alias("count"), *metric_cols)
        observed_df.write.mode("append").options(**_NO_SUCCESS_FILE).parquet(self.path)
        self.rows: DataFrame = spark.read.schema(df.schema).parquet(self.path)
        self.measures: dict = observation.get
        self.count: int = self.measures["count"]

    def discard(self) -> None:
        """Delete the table's files early. :attr:`rows` must not be read afterwards."""
        self._folder.remove()


class CachedJoinTable:
    """A DataFrame cached on executor disks, partitioned and sorted by ``key`` for repeated joins.

    Only the other side of such a join is shuffled. Spark recomputes lost partitions from lineage,
    so the source tables of ``df`` must be kept as long as this one.
    """

    def __init__(self, df: DataFrame, key: str, n_partitions: int):
        partitioned_df = df.repartition(n_partitions, key).sortWithinPartitions(key)
        self.rows: DataFrame = partitioned_df.persist(StorageLevel.DISK_ONLY)
        _temp_tables.get([]).append(self)
        # The planner only sees the partitioning and sort order once the cache is materialized.
        self.count: int = self.rows.count()

    def discard(self) -> None:
        self.rows.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a :class:`Stored` table and read it back, for reuse across plan branches."""
    return Stored(df).rows


@contextmanager
def working_tables() -> Iterator[list[Stored | CachedJoinTable]]:
    """Track the temporary tables created in this block and discard them on exit, even on error."""
    created_tables: list[Stored | CachedJoinTable] = []
    token = _temp_tables.set(created_tables)
    try:
        yield created_tables
    finally:
        _temp_tables.reset(token)
        for table in created_tables:
            table.discard()


def materialize_result(compute: Callable[..., DataFrame], *args) -> Stored:
    """Materialize the result of ``compute(*args)`` and discard its intermediate tables."""
    with working_tables() as created_tables:
        result = Stored(compute(*args))
        created_tables.remove(result)
    _temp_tables.get([]).append(result)
    return result


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`materialize`, this preserves partitions and their row order.

    If the cluster configures the checkpoint directory, file cleanup is left to Spark's cleaner.
    """
    sc = df.sparkSession.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(create_scratch_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def read_union(tables: Sequence[Stored]) -> DataFrame:
    """Read the union of any number of tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[table.path for table in tables]
    )
