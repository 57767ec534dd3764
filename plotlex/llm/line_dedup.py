"""Line-level deduplication across documents, using an index that supports inserts and deletes.

The source of truth is a reference-count table with the document frequency of each line key. Keys
at or above the threshold are also stored in cuckoo filters, one per shard. Tasks use the filters
to pass nearly all lines through without a shuffle; only candidate lines (filter hits) are joined
with the table. Inserting or deleting documents updates the counts, and keys that cross the
threshold are added to or removed from their filter. A delete therefore exactly reverses an insert,
and previously dropped lines are retained again.

The join also identifies the filters' false positives, about one key in ten thousand. Excluding
these makes the filters exact, so each text is cleaned in the task that reads it, regardless of how
many lines are dropped.

Counts are stored as an append-only ledger of signed deltas. An update appends deltas for the keys
it affects without rewriting existing rows; saving the index compacts them into totals.

Lines are delimited by LF. A line's key is a 128-bit hash of the line after trimming ASCII
whitespace and lowercasing A to Z. Blank lines have no key and are never dropped.
"""

import json
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.llm.batches import Texts, add_columns, flat_map_texts
from plotlex.llm.cuckoo import CuckooFilter
from plotlex.operators.counts import sum_by_key
from plotlex.operators.skew import broadcast_or_salted_join
from plotlex.sources import paths
from plotlex.sources.scratch import Stored

# The key hash is split in two: ``high`` selects the shard and ``low`` is stored in its filter.
_KEY_COLUMNS = ["high", "low"]
_COUNTS_SCHEMA = "high bigint, low bigint, n_docs bigint"
_FILTERS_SCHEMA = "shard bigint, n_keys bigint, buckets binary"


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of line counts. Updates return a new index and leave this one usable.

    Each row counts as a document regardless of its id, so duplicate rows are counted again. A null
    or empty text is one blank line. ``common`` holds the keys with a count of at least ``min_docs``.
    """

    ledger: DataFrame
    common: DataFrame
    filters: DataFrame
    min_docs: int
    n_shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = 10, n_shards: int = 256
    ) -> "LineIndex":
        """Create an empty index that drops keys found in at least ``min_docs`` documents.

        Each shard is built by a single task, so allow one shard per few million such keys.
        """
        if min_docs < 1 or n_shards < 1:
            raise ValueError("min_docs and n_shards must be positive")
        counts, filters = (
            spark.createDataFrame([], schema).limit(0)
            for schema in (_COUNTS_SCHEMA, _FILTERS_SCHEMA)
        )
        return cls(counts, counts.select(_KEY_COLUMNS), filters, min_docs, n_shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        counts = spark.read.schema(_COUNTS_SCHEMA).parquet(paths.join(folder, "counts"))
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(
            paths.join(folder, "filters")
        )
        parameters = json.loads(
            paths.read_small_file(spark, paths.join(folder, "index.json"))
        )
        common = counts.filter(F.col("n_docs") >= parameters["min_docs"]).select(
            _KEY_COLUMNS
        )
        return cls(counts, common, filters, **parameters)

    @property
    def counts(self) -> DataFrame:
        """``(high, low, n_docs)`` for every key that occurs in at least one document."""
        return sum_by_key(_KEY_COLUMNS, self.ledger).filter("n_docs > 0")

    def save(self, folder: str) -> None:
        """Write the index to a new folder. A partially written index cannot be loaded."""
        self.counts.write.parquet(paths.join(folder, "counts"))
        self.filters.write.parquet(paths.join(folder, "filters"))
        parameters = json.dumps({"min_docs": self.min_docs, "n_shards": self.n_shards})
        paths.write_note(
            self.counts.sparkSession, paths.join(folder, "index.json"), parameters
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with ``docs`` added, without rereading already indexed documents."""
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with ``docs`` removed. Their texts must match those inserted.

        Raises ``ValueError`` if any line's count would become negative.
        """
        return self._changed(docs, -1)

    def apply(self, docs: DataFrame, filter_bytes: int = 64 << 20) -> DataFrame:
        """Add ``kept_text``, ``n_lines`` and ``n_dropped``, preserving the other columns.

        Lines whose key has reached the threshold are dropped, and the rest are joined with LF.
        ``kept_text`` is empty if the text is null or all its lines are dropped. Texts may have any
        length, and empty input produces empty output.

        At most ``filter_bytes`` of filters are sent to tasks. All lines in shards that do not fit
        are checked against the count table. In that case, or if there are too many false positives
        to broadcast, this falls back to joining the texts with their confirmed common lines, which
        gives the same result.
        """
        identity = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
            "identity"
        )
        input_df = docs.drop("kept_text", "n_lines", "n_dropped")
        keyed_df = input_df.select(identity, "text", F.struct("*").alias("row"))
        flagged_df = self._with_drops(keyed_df, filter_bytes)
        lines = F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines")
        split_df = flagged_df.select(
            "row", lines, F.coalesce("drops", F.array()).alias("drops")
        )
        return split_df.select(
            "row.*",
            F.array_join(
                _remove_at_positions(F.col("lines"), F.col("drops")), "\n"
            ).alias("kept_text"),
            F.size("lines").cast("bigint").alias("n_lines"),
            F.size("drops").cast("bigint").alias("n_dropped"),
        )

    def _with_drops(self, keyed_df: DataFrame, filter_bytes: int) -> DataFrame:
        """Add ``drops``, the sorted line numbers to remove from each text; null means none."""
        n_common, max_shard_bytes = self.filters.agg(
            F.sum("n_keys"), F.max(F.length("buckets"))
        ).first()
        n_loaded = min(filter_bytes // (max_shard_bytes or 1), self.n_shards)
        filter_rows = self.filters.filter(F.col("shard") < n_loaded).collect()
        filters = {row.shard: CuckooFilter(row.buckets) for row in filter_rows}
        sharded_filter = _ShardedFilter(filters, n_loaded, self.n_shards)

        schema = "line int, high bigint, low bigint"
        candidates = Stored(
            flat_map_texts(keyed_df, sharded_filter.suspects, schema, ["identity"])
        )
        false_positives = (
            self._false_alarms(candidates) if n_loaded == self.n_shards else None
        )
        if false_positives is None:
            flagged_df = self._join_confirmed(keyed_df, candidates, n_common or 0)
        else:
            exact_filter = replace(sharded_filter, false_alarms=false_positives)
            flagged_df = add_columns(
                keyed_df, exact_filter.line_numbers, "drops array<int>"
            )
        candidates.discard()
        return flagged_df

    def _false_alarms(self, candidates: Stored) -> np.ndarray | None:
        """Return the sorted false-positive keys, or None if there are too many to broadcast."""
        false_positives = Stored(
            candidates.rows.select(_KEY_COLUMNS)
            .distinct()
            .join(self.common, _KEY_COLUMNS, "left_anti")
        )
        keys = None
        if false_positives.count <= settings.BROADCAST_ROWS.get(
            false_positives.rows.sparkSession
        ):
            keys = np.sort(
                _combine_key_halves(
                    *(column.to_numpy() for column in false_positives.rows.toArrow())
                )
            )
        false_positives.discard()
        return keys

    def _join_confirmed(
        self, keyed_df: DataFrame, candidates: Stored, n_common: int
    ) -> DataFrame:
        """Add ``drops`` by joining the candidate lines with the common keys."""
        confirmed_df = broadcast_or_salted_join(
            candidates.rows,
            self.common,
            "high",
            at_most=n_common,
            spread_by="identity",
            also_on=["low"],
        )
        line_numbers = F.sort_array(F.collect_set("line")).alias("drops")
        drops = Stored(
            confirmed_df.groupBy("identity").agg(line_numbers),
            lines=F.sum(F.size("drops")),
        )
        # Only duplicate rows can skew ``identity``, and adaptive execution splits those partitions.
        return broadcast_or_salted_join(
            keyed_df,
            drops.rows,
            "identity",
            "left",
            at_most=drops.measures["lines"] or 0,
            spread_by="identity",
            hot=(),
        )

    def _changed(self, docs: DataFrame, sign: int) -> "LineIndex":
        keys_df = flat_map_texts(docs, _distinct_keys, "high bigint, low bigint", [])
        deltas = Stored(
            keys_df.groupBy(_KEY_COLUMNS).agg((F.count("*") * sign).alias("n_docs"))
        )
        members = Stored(self._members_after(deltas), overdrawn=F.count_if("overdrawn"))
        if n_negative := members.measures["overdrawn"]:
            deltas.discard()
            members.discard()
            raise ValueError(
                f"{n_negative} lines would be deleted more often than they were added"
            )

        sharded_df = members.rows.withColumn(
            "shard", F.pmod("high", F.lit(self.n_shards))
        )
        by_shard = sharded_df.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return replace(
            self,
            ledger=self.ledger.union(deltas.rows),
            common=members.rows.filter("stays").select(_KEY_COLUMNS),
            filters=Stored(
                by_shard.applyInArrow(_update_shard_filter, _FILTERS_SCHEMA)
            ).rows,
        )

    def _members_after(self, deltas: Stored) -> DataFrame:
        """Return ``(high, low, was, stays, overdrawn)`` for keys with at least one flag set.

        ``was`` and ``stays`` indicate whether the key is common before and after applying
        ``deltas``, and ``overdrawn`` whether its count becomes negative. There are no hot keys
        here, because each key has at most one ledger row per update.
        """
        affected_df = broadcast_or_salted_join(
            self.ledger,
            deltas.rows.select(_KEY_COLUMNS),
            "high",
            "left_semi",
            at_most=deltas.count,
            spread_by="low",
            hot=(),
            also_on=["low"],
        )
        old_counts_df = affected_df.groupBy(_KEY_COLUMNS).agg(
            F.sum("n_docs").alias("before")
        )
        old_count = F.coalesce("before", F.lit(0))
        new_count = old_count + F.col("n_docs")
        transition = (new_count >= self.min_docs).cast("int") - (
            old_count >= self.min_docs
        ).cast("int")
        transitions_df = deltas.rows.join(old_counts_df, _KEY_COLUMNS, "left").select(
            *_KEY_COLUMNS,
            transition.alias("stays"),
            (new_count < 0).cast("int").alias("overdrawn"),
        )
        baseline_df = self.common.withColumns({"was": F.lit(1), "stays": F.lit(1)})
        members_df = sum_by_key(
            _KEY_COLUMNS,
            baseline_df,
            transitions_df.filter("stays != 0 OR overdrawn > 0"),
        )
        flags = [
            (F.col(name) > 0).alias(name) for name in ("was", "stays", "overdrawn")
        ]
        return members_df.select(*_KEY_COLUMNS, *flags)


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Build an index from ``docs`` and run :meth:`LineIndex.apply` on the same documents."""
    return LineIndex.empty(docs.sparkSession, min_docs).insert(docs).apply(docs)


@dataclass(frozen=True)
class _ShardedFilter:
    """Cuckoo filters for the first ``n_loaded`` shards. Shards without common keys have none."""

    filters: dict[int, CuckooFilter]
    n_loaded: int
    n_shards: int
    false_alarms: np.ndarray = field(default_factory=lambda: np.empty(0, "S16"))

    def suspects(self, texts: Texts) -> list[np.ndarray]:
        """Return ``(text index, line number, high, low)`` for lines that may be common."""
        rows, lines, high, low = _line_keys(texts)
        shards = high % self.n_shards
        is_candidate = shards >= self.n_loaded
        order = np.argsort(shards)
        shard_ids, starts = np.unique(shards[order], return_index=True)
        for shard, indices in zip(shard_ids.tolist(), np.split(order, starts[1:])):
            if shard in self.filters:
                is_candidate[indices] = self.filters[shard].may_hold(
                    low[indices].view(np.uint64)
                )
        keys = _combine_key_halves(high[is_candidate], low[is_candidate])
        left, right = (
            np.searchsorted(self.false_alarms, keys, side) for side in ("left", "right")
        )
        candidate_indices = np.flatnonzero(is_candidate)[left == right]
        return [
            column[candidate_indices]
            for column in (rows, lines.astype(np.int32), high, low)
        ]

    def line_numbers(self, texts: Texts) -> list[pa.Array]:
        """Return the sorted line numbers from :meth:`suspects`, grouped by text."""
        rows, lines, _, _ = self.suspects(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, lines)]


def _combine_key_halves(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Combine the two halves of each key into one sortable 16-byte value."""
    return np.stack([high, low], axis=1).view("S16").ravel()


def _line_keys(texts: Texts) -> tuple[np.ndarray, ...]:
    """Return ``(text index, line number, high, low)`` for every non-blank line."""
    hashed_lines = [
        (row, line_number, xxhash.xxh3_128_digest(key))
        for row, text in enumerate(texts)
        for line_number, line in enumerate(text.lower().split(b"\n"))
        if (key := line.strip())
    ]
    rows, line_numbers, digests = zip(*hashed_lines) if hashed_lines else ((), (), ())
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    return np.array(rows, np.int64), np.array(line_numbers, np.int64), high, low


def _distinct_keys(texts: Texts) -> list[np.ndarray]:
    """Return ``(text index, high, low)``, with keys deduplicated within each text."""
    rows, _, high, low = _line_keys(texts)
    return list(np.unique(np.stack([rows, high, low], axis=1), axis=0).T.copy())


def _update_shard_filter(members: pa.Table, earlier: pa.Table) -> pa.Table:
    """Update a shard's filter by inserting or deleting the keys that crossed the threshold.

    If the shard is new or its filter overflows, the filter is rebuilt from the exact keys.
    """
    members = members.sort_by("low")
    keys = members["low"].to_numpy().view(np.uint64)
    was_common = members["was"].to_numpy()
    is_common = members["stays"].to_numpy()
    shard_filter = CuckooFilter(earlier["buckets"][0].as_py()) if len(earlier) else None
    for key in keys[was_common & ~is_common].tolist():
        shard_filter.delete(key)
    if shard_filter is None or not all(
        map(shard_filter.insert, keys[is_common & ~was_common].tolist())
    ):
        shard_filter = CuckooFilter.holding(keys[is_common].tolist())
    row = {
        "shard": members["shard"][:1],
        "n_keys": [is_common.sum()],
        "buckets": [shard_filter.to_bytes()],
    }
    return pa.table(row).slice(0, int(is_common.any()))


def _remove_at_positions(values: Column, positions: Column) -> Column:
    """Remove the array elements at sorted ``positions`` by concatenating the slices between them."""
    starts = F.concat(F.array(F.lit(-1)), positions)
    ends = F.concat(positions, F.array(F.size(values)))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(values, start + 2, end - start - 1)
        )
    )
