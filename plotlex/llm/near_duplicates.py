"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

The resulting groups are the same as if every pair in every bucket were verified, but those pairs
are never enumerated, because a single bucket may hold a third of the corpus.

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each bucket's members are verified against its pivot, the member with the highest centrality.
   This takes linear time for a group of near-duplicates and resolves most buckets.
3. Buckets that still span multiple groups are resolved exactly with prefix filtering (Xiao et al.,
   2008): two similar sets must share one of their rarest shingles, which rules out texts that only
   share boilerplate. Only groups that pass this filter are verified against each other, in tiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotlex.llm.batches import (
    Texts,
    add_columns,
    rows_to_columns,
    aggregate_counters,
    flat_map_texts,
)
from plotlex.llm.minhash import Banding, shingle_sets
from plotlex.llm.words import hash_slots
from plotlex.operators.components import component_labels
from plotlex.operators.skew import broadcast_or_salted_join, join_stored, salted_join
from plotlex.operators.tiles import map_tiles, assign_tiles
from plotlex.sources.scratch import Stored, materialize_result

# Approximate number of shingles on each side of a tile.
_TILE_SHINGLES = 250_000

# A pivot is a single set and cheap to replicate, so its candidates are split into smaller tiles.
_PIVOT_TILE_SHINGLES = _TILE_SHINGLES // 10

# Size of the hashed frequency table used to order shingles. The order does not affect the result.
_COUNTERS = 1 << 22


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Group near-duplicates, returning ``(doc_id, n_shingles, component_id, kept)`` for each row.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component, and ``kept`` is
    true for that document. LSH misses a pair exactly at the threshold with probability ``miss_rate``.

    Null texts and texts with no words are never linked. Neither are rows with a null id, which are
    kept and have a null component. Rows with the same id are treated as versions of one document,
    so a link to any of them applies to all. Texts are never truncated, other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    search = _NearDuplicateSearch(
        shingle_words, min_percent, Banding.reaching(min_percent / 100, miss_rate)
    )
    input_df = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    return materialize_result(search.groups, input_df).rows


def drop_near_duplicates(docs: DataFrame, **parameters) -> DataFrame:
    """Keep one row per group found by :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest text.
    """
    groups_df = near_duplicate_groups(docs, **parameters).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts_df = groups_df.groupBy("doc_id", "kept").count()
    duplicate_ids = Stored(
        id_counts_df.filter("NOT kept OR count > 1").drop("count"),
        repeats=F.count_if("kept"),
    )
    keyed_df = docs.select("doc_id", F.struct("*").alias("row"))
    flagged_df = join_stored(
        keyed_df, duplicate_ids, "doc_id", "left", spread_by="row.text"
    )
    deduplicated_df = flagged_df.filter(F.col("kept").isNull()).select("row")
    if duplicate_ids.measures["repeats"]:
        first_row = F.min_by("row", F.struct("row.text")).alias("row")
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("kept").groupBy("doc_id").agg(first_row).select("row")
        )
    return deduplicated_df.select("row.*")


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Stages of the search. A node is a document id, and a label is a group's smallest node."""

    shingle_words: int
    percent: int
    banding: Banding

    def groups(self, docs: DataFrame) -> DataFrame:
        schema = "size bigint, digest binary, buckets array<bigint>"
        signatures_df = Stored(add_columns(docs, self._sign, schema).drop("text")).rows
        duplicate_edges_df, representatives_df = _split_exact_duplicates(
            signatures_df.filter("size > 0 AND node IS NOT NULL")
        )
        members, n_buckets = _find_candidate_buckets(representatives_df)

        # Only candidates need full shingle sets, so recompute those instead of storing every set.
        candidate_nodes = Stored(members.rows.select("node").distinct())
        texts_df = join_stored(docs, candidate_nodes, "node", spread_by="text")
        sets = Stored(
            add_columns(texts_df, self._pack, "size bigint, shingles binary").drop(
                "text"
            )
        )

        labels = component_labels(self._links_to_pivots(members, n_buckets, sets.rows))
        remaining_edges_df = self._remaining_links(
            _find_unresolved_members(members, n_buckets, labels), sets.rows
        )
        final_labels = component_labels(
            duplicate_edges_df.union(labels.rows).union(remaining_edges_df)
        )
        component_id = F.coalesce("label", "node")
        return join_stored(
            signatures_df, final_labels, "node", "left", spread_by="digest"
        ).select(
            F.col("node").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("node")).alias("kept"),
        )

    def _links_to_pivots(
        self, members: Stored, n_buckets: int, sets_df: DataFrame
    ) -> DataFrame:
        pivot = F.max_by("node", F.struct("centrality", "node")).alias("target")
        pivots_df = members.rows.groupBy("bucket").agg(pivot)
        paired_df = broadcast_or_salted_join(
            members.rows, pivots_df, "bucket", at_most=n_buckets, spread_by="node"
        )
        candidate_pairs = Stored(
            paired_df.filter("node != target").select("node", "target").distinct()
        )
        targets_df = candidate_pairs.rows.select(
            F.col("target").alias("node"), "target"
        ).distinct()
        sides = [
            broadcast_or_salted_join(
                sets_df,
                side_df,
                "node",
                at_most=candidate_pairs.count,
                spread_by="size",
            )
            for side_df in (candidate_pairs.rows, targets_df)
        ]
        return self._verified(*sides, _PIVOT_TILE_SHINGLES)

    def _remaining_links(self, unresolved: Stored, sets_df: DataFrame) -> DataFrame:
        """Find edges between different groups among the ``unresolved`` ``(node, label)`` rows."""
        if not unresolved.count:
            return unresolved.rows
        labelled_df = join_stored(sets_df, unresolved, "node", spread_by="size")
        candidate_pairs = Stored(self._groups_within_reach(labelled_df))
        if not candidate_pairs.count:
            return candidate_pairs.rows
        candidates_df = join_stored(
            labelled_df, candidate_pairs, "label", spread_by="node"
        ).drop("label")
        targets_df = broadcast_or_salted_join(
            labelled_df.withColumnRenamed("label", "target"),
            candidate_pairs.rows.select("target").distinct(),
            "target",
            at_most=candidate_pairs.count,
            spread_by="node",
        )
        return self._verified(candidates_df, targets_df, _TILE_SHINGLES)

    def _groups_within_reach(self, labelled_df: DataFrame) -> DataFrame:
        """Return ``(label, target)`` for the pairs of groups that pass the prefix filter.

        Each group is aggregated to one row per shingle, so group size does not multiply the work.
        The larger group is the target, so its sets are shuffled once for all its candidates.
        """
        packed_df = labelled_df.select("label", F.col("shingles").alias("text"))
        counts = aggregate_counters(packed_df, _count_shingles, _COUNTERS)
        frequencies = np.minimum(counts, 2**31 - 1).astype(np.int32)
        schema = "shingle bigint, size bigint, reach bigint"
        prefixes_df = flat_map_texts(
            packed_df, lambda sets: self._prefixes(sets, frequencies), schema, ["label"]
        )
        group_prefixes_df = Stored(
            prefixes_df.groupBy("shingle", "label").agg(
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
                F.count("*").alias("n"),
            )
        ).rows
        # The smaller set of a similar pair has reach >= size, which boilerplate alone never gives.
        anchors_df = group_prefixes_df.filter("reach >= size").select(
            "shingle", F.struct("*").alias("other")
        )
        matches_df = salted_join(
            group_prefixes_df, anchors_df, "shingle", spread_by="label"
        ).filter("label != other.label AND size <= other.reach AND other.size <= reach")
        endpoints = [F.struct("n", "label"), F.struct("other.n", "other.label")]
        directed_pair = F.struct(
            F.greatest(*endpoints).alias("larger"), F.least(*endpoints).alias("smaller")
        )
        pair_key = [F.least("label", "other.label"), F.greatest("label", "other.label")]
        pairs_df = matches_df.groupBy(*pair_key).agg(F.max(directed_pair).alias("way"))
        return pairs_df.selectExpr(
            "way.smaller.label AS label", "way.larger.label AS target"
        )

    def _verified(
        self, candidates_df: DataFrame, targets_df: DataFrame, side: int
    ) -> DataFrame:
        """Return edges from each candidate to a similar set with the same ``target``, if any."""
        tiles = assign_tiles(
            candidates_df, targets_df, ["target"], "node", "node", side, "size"
        )
        return map_tiles(tiles, ["target"], self._first_links, "a bigint, b bigint")

    def _sign(self, texts: Texts) -> list:
        sets = shingle_sets(texts, self.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return [list(map(len, sets)), digests, list(self.banding.buckets(sets))]

    def _pack(self, texts: Texts) -> list:
        sets = shingle_sets(texts, self.shingle_words)
        return [list(map(len, sets)), [shingles.tobytes() for shingles in sets]]

    def _prefixes(
        self, packed: Sequence[bytes], frequencies: np.ndarray
    ) -> list[np.ndarray]:
        """Return ``(set index, shingle, size, reach)`` for the rarest shingles of each set.

        ``reach`` is the maximum size of a set that can still meet the similarity threshold if this
        is the first shared shingle.
        """
        blocks = [np.empty((4, 0), np.int64)]
        for row, shingles in enumerate(map(_unpack_shingles, packed)):
            size = len(shingles)
            counts = frequencies[hash_slots(shingles, _COUNTERS)]
            prefix = np.argsort(counts, kind="stable")[
                : size * (100 - self.percent) // 100 + 1
            ]
            positions = np.flatnonzero(counts[prefix] > 1)
            max_match_size = (size - positions) * (
                100 + self.percent
            ) // self.percent - size
            shared_shingles = shingles[prefix[positions]].view(np.int64)
            blocks.append(
                np.stack(
                    np.broadcast_arrays(row, shared_shingles, size, max_match_size)
                )
            )
        return list(np.concatenate(blocks, axis=1))

    def _first_links(self, candidates: pa.RecordBatch, targets: pa.RecordBatch) -> list:
        """Link each candidate to the first target that meets the Jaccard threshold.

        A tile's targets already belong to one group, so one edge per candidate is enough.
        """
        target_nodes = targets["node"].to_pylist()
        target_sizes = targets["size"].to_numpy()
        target_shingles = _unpack_shingles(b"".join(targets["shingles"].to_pylist()))
        unique_shingles, codes = np.unique(target_shingles, return_inverse=True)
        starts = np.cumsum(target_sizes) - target_sizes
        edges = []
        for node, packed in zip(
            candidates["node"].to_pylist(), candidates["shingles"].to_pylist()
        ):
            shingles = _unpack_shingles(packed)
            positions = np.minimum(
                np.searchsorted(unique_shingles, shingles), len(unique_shingles) - 1
            )
            in_candidate = np.zeros(len(unique_shingles), np.int32)
            in_candidate[positions[unique_shingles[positions] == shingles]] = 1
            overlap = np.add.reduceat(
                in_candidate[codes], starts, dtype=np.int32
            ).astype(np.int64)
            is_similar = 100 * overlap >= self.percent * (
                target_sizes + len(shingles) - overlap
            )
            if is_similar.any():
                edges.append((node, target_nodes[is_similar.argmax()]))
        return rows_to_columns(edges, 2)


def _split_exact_duplicates(signatures_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical shingle sets, using the smallest node as the representative.

    Returns the edges from duplicates to their representatives, and the representatives' rows.
    """
    by_digest_df = signatures_df.groupBy("digest").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    duplicate_digests = Stored(by_digest_df.filter("first != last").drop("last"))
    flagged_df = join_stored(
        signatures_df, duplicate_digests, "digest", "left", spread_by="node"
    )
    duplicate_edges_df = flagged_df.filter("node != first").select("node", "first")
    return duplicate_edges_df, flagged_df.filter("first IS NULL OR node = first")


def _find_candidate_buckets(representatives_df: DataFrame) -> tuple[Stored, int]:
    """Return ``(bucket, node, n_members, centrality)`` for multi-node buckets, and the bucket count.

    A node's centrality is the total size of its buckets. It is highest for the text that a group of
    near-duplicates derives from, and that text is similar to most of them.
    """
    exploded_df = representatives_df.select(
        "node", F.explode("buckets").alias("bucket")
    )
    has_multiple_nodes = (F.min("node") != F.max("node")).alias("several")
    bucket_sizes_df = exploded_df.groupBy("bucket").agg(
        F.count("*").alias("n_members"), has_multiple_nodes
    )
    candidate_buckets = Stored(bucket_sizes_df.filter("several").drop("several"))
    members_df = join_stored(
        exploded_df, candidate_buckets, "bucket", spread_by="node"
    ).distinct()
    centrality = F.sum("n_members").over(Window.partitionBy("node"))
    return (
        Stored(members_df.withColumn("centrality", centrality)),
        candidate_buckets.count,
    )


def _find_unresolved_members(members: Stored, n_buckets: int, labels: Stored) -> Stored:
    """Return ``(node, label)`` for members of buckets with an unverified cross-group pair."""
    multi_pair_df = members.rows.filter("n_members > 2")
    labelled_df = join_stored(multi_pair_df, labels, "node", "left", spread_by="bucket")
    labelled_df = labelled_df.withColumn("label", F.coalesce("label", "node"))
    bucket_flags_df = labelled_df.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    mixed_buckets_df = bucket_flags_df.filter("mixed").select("bucket")
    unresolved_df = broadcast_or_salted_join(
        labelled_df, mixed_buckets_df, "bucket", at_most=n_buckets, spread_by="node"
    )
    return Stored(unresolved_df.select("node", "label").distinct())


def _count_shingles(packed: Sequence[bytes], table: np.ndarray) -> None:
    np.add.at(table, hash_slots(_unpack_shingles(b"".join(packed)), _COUNTERS), 1)


def _unpack_shingles(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.uint64)
