"""Versioned Parquet tables with atomic commits.

Each commit writes only its own rows to a separate directory, followed by an empty marker file.
Readers ignore directories without a marker, so a crash leaves either the old or the new version.
Commits are idempotent per version, which makes micro-batch replays safe.

A table can be partitioned by an integer, so that an update reads only the affected partitions.

Each table supports one writer at a time. Nothing is ever deleted, since a reader may still need it;
:meth:`AppendTable.superseded` lists the directories that a retention policy may expire.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotlex.sources import paths

_CHANGES = "changes"
_SNAPSHOTS = "snapshots"


def key_bucket(key: str, n_buckets: int) -> Column:
    """Return the hash bucket of ``key``, for partitioning a table that is updated by that key."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(n_buckets))


class AppendTable:
    """An append-only table containing the rows of all commits.

    ``partition`` is an integer expression over a row's key and must never change for a given table.
    """

    # Compact once this many commits are pending and their size reaches this fraction of the last
    # snapshot's size. This bounds the average write amplification.
    compact_after_commits = 16
    compact_after_share = 0.25

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self._known: dict[str, list[int]] = {}

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._marked(_CHANGES)

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as ``version``. Do nothing if that version is already committed."""
        self._known = {kind: self._marked(kind) for kind in (_CHANGES, _SNAPSHOTS)}
        committed = self._known[_CHANGES]
        if version in committed:
            return
        if committed and version < committed[-1]:
            raise ValueError(
                f"{self.path} is already at version {committed[-1]}, past {version}"
            )
        self._write(df, _CHANGES, version)
        if self._compaction_is_due():
            self.compact()

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a single commit."""
        return self._scan(_CHANGES, [version]).drop("version")

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs for the keys in ``df``."""
        return [
            partition_id
            for (partition_id,) in df.select(self.partition).distinct().collect()
        ]

    def read(
        self, as_of: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of`` (default: latest), optionally only ``partitions``."""
        snapshots, pending = self._parts(as_of)
        if snapshots:
            base_df = self._scan(_SNAPSHOTS, snapshots[-1:], partitions)
        else:
            base_df = self._scan(_CHANGES, pending[:1], partitions)
            pending = pending[1:]
        base_df = base_df.drop("version")
        if not pending:
            return base_df
        changes_df = self._scan(_CHANGES, pending, partitions)
        return self._merge(base_df, changes_df).select(*self.schema.names)

    def compact(self) -> None:
        """Write a snapshot of the current state, so readers need not merge earlier commits."""
        _, pending = self._parts()
        if pending:
            self._write(self.read(), _SNAPSHOTS, pending[-1])

    def superseded(self) -> list[str]:
        """List the directories not needed by reads as of the second-latest snapshot or later."""
        snapshots = self._marked(_SNAPSHOTS)
        if len(snapshots) < 2:
            return []
        old_changes = [
            version for version in self.versions() if version <= snapshots[-2]
        ]
        return self._folders(_CHANGES, old_changes) + self._folders(
            _SNAPSHOTS, snapshots[:-2]
        )

    def _merge(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge the base rows with subsequent changes, which have a ``version`` column."""
        return base_df.unionByName(changes_df.drop("version"))

    def _parts(self, as_of: int | None = None) -> tuple[list[int], list[int]]:
        """Return the snapshot versions and the uncompacted commit versions, up to ``as_of``."""
        snapshots, commits = (
            [
                version
                for version in self._marked(kind)
                if as_of is None or version <= as_of
            ]
            for kind in (_SNAPSHOTS, _CHANGES)
        )
        return snapshots, [
            version for version in commits if version > max(snapshots, default=-1)
        ]

    def _compaction_is_due(self) -> bool:
        snapshots, pending = self._parts()
        if len(pending) < self.compact_after_commits:
            return False
        snapshot_bytes = self._bytes(_SNAPSHOTS, snapshots[-1:])
        return (
            self._bytes(_CHANGES, pending) >= self.compact_after_share * snapshot_bytes
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        [version_dir] = self._folders(kind, [version])
        typed_cols = [df[field.name].cast(field.dataType) for field in self.schema]
        if self.partition is None:
            writer = df.select(*typed_cols).write
        else:
            partitioned_df = df.select(*typed_cols).withColumn("part", self.partition)
            writer = partitioned_df.hint("rebalance", "part").write.partitionBy("part")
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            version_dir
        )
        paths.write_note(self.spark, self._marker(kind, version))
        if self._known:
            self._known[kind].append(version)

    def _scan(
        self,
        kind: str,
        versions: Sequence[int],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "long")
        input_dirs = self._folders(kind, versions)
        if partitions is not None:
            partition_names = {f"part={partition_id}" for partition_id in partitions}
            input_dirs = [
                paths.join(version_dir, name)
                for version_dir in input_dirs
                for name in sorted(
                    partition_names.intersection(
                        paths.names_in(self.spark, version_dir)
                    )
                )
            ]
        reader = self.spark.read.schema(schema)
        if input_dirs:
            reader = reader.option("basePath", paths.join(self.path, kind))
        return reader.parquet(*input_dirs).select(*schema.names)

    def _marked(self, kind: str) -> list[int]:
        """List the versions with a commit marker. A writer caches them until another commits."""
        if self._known:
            next_version = max(self._known[_CHANGES], default=-1) + 1
            if not paths.exists(self.spark, self._marker(_CHANGES, next_version)):
                return list(self._known[kind])
            self._known = {}
        markers = paths.names_in(self.spark, paths.join(self.path, "_committed", kind))
        return sorted(int(name) for name in markers if name.isdigit())

    def _marker(self, kind: str, version: int) -> str:
        return paths.join(self.path, "_committed", kind, str(version))

    def _folders(self, kind: str, versions: Sequence[int]) -> list[str]:
        return [
            paths.join(self.path, kind, f"version={version}") for version in versions
        ]

    def _bytes(self, kind: str, versions: Sequence[int]) -> int:
        return sum(
            paths.get_size_bytes(self.spark, path)
            for path in self._folders(kind, versions)
        )


def list_superseded_dirs(spark: SparkSession, store_dir: str) -> list[str]:
    """List the superseded directories of all tables in ``store_dir``, using only commit markers."""
    paths.require_inputs_exist(spark, store_dir)
    return [
        version_dir
        for name in sorted(paths.names_in(spark, store_dir))
        for version_dir in AppendTable(
            spark, paths.join(store_dir, name), "struct<>"
        ).superseded()
    ]


class _KeyedTable(AppendTable):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        super().__init__(spark, path, schema, partition)
        self.keys = list(keys)


class UpsertTable(_KeyedTable):
    """A table that keeps the latest row per key. Keys must be unique within a commit."""

    def _merge(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        latest_df = (
            changes_df.withColumn("age", row_num)
            .filter(F.col("age") == 1)
            .drop("age", "version")
        )
        return base_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(latest_df)


class CounterTable(_KeyedTable):
    """A table that sums all non-key columns per key. Keys must be unique within a commit.

    Commits may contain negative deltas. Keys whose sums are all zero are dropped.
    """

    def amounts(self) -> DataFrame:
        """Return the unaggregated snapshot and delta rows, for callers that shuffle them anyway."""
        snapshots, pending = self._parts()
        df = self._scan(_SNAPSHOTS, snapshots[-1:]).union(self._scan(_CHANGES, pending))
        return df.drop("version")

    def _merge(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        counter_cols = [name for name in self.schema.names if name not in self.keys]
        sum_exprs = [F.sum(name).alias(name) for name in counter_cols]
        totals_df = (
            super()._merge(base_df, changes_df).groupBy(*self.keys).agg(*sum_exprs)
        )
        return totals_df.filter(sum(F.abs(name) for name in counter_cols) > 0)
