"""Group near-duplicate embeddings using E8 lattice LSH and exact cosine similarity.

Each distinct vector is indexed in one cell per hash table, and probes that cell and a few
neighbouring ones. The queries probing a cell are compared with its indexed vectors within a task,
and oversized cells are split into tiles.

The first pass shuffles only compact sketches, and the second shuffles full vectors only for the
candidates that pass the sketch filter. Links (matching pairs) are never materialized as rows: a
tile returns each vector's link count and one edge into its connected component. A pair may collide
in several tables, and only its first collision is counted.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotlex.functions.matrices import as_list_array, as_matrix
from plotlex.llm.lattice import LatticeIndex, max_hamming_distance, sign_sketches
from plotlex.operators.components import component_labels, local_component_labels
from plotlex.operators.counts import sum_by_key
from plotlex.operators.skew import join_stored
from plotlex.operators.tiles import map_tiles, assign_tiles
from plotlex.sources.scratch import Stored, materialize, materialize_result
from plotlex.sources.shipping import ship_package

_TILE_SIDE = 1000


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.995
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every ``(vec_id, embedding)`` row.

    Two rows are linked if they form a candidate pair and their double-precision cosine similarity
    is at least ``min_cosine``. A pair exactly at the threshold is found with probability
    ``recall``, and closer pairs with higher probability. ``component_id`` is the smallest id in the
    connected component, and that vector is marked as ``kept``.

    Identical vectors are always linked, and vectors of different dimensions never are. A vector
    that is null, empty or zero, or has a null or non-finite element, has no links. Neither does a
    row with a null id, which is kept and has a null component. Rows with duplicate ids count as
    separate vectors but share a component. Other columns are ignored.
    """
    nodes = vectors.select(F.col("vec_id").cast("bigint").alias("node"), "embedding")
    return materialize_result(
        _compute_duplicate_groups,
        nodes.withColumn("key", _vector_key()),
        min_cosine,
        recall,
    ).rows


def _compute_duplicate_groups(
    rows: DataFrame, min_cosine: float, recall: float
) -> DataFrame:
    valid_rows = rows.filter(F.col("key").isNotNull())
    deduplicated = valid_rows.groupBy("key").agg(
        F.min("node").alias("first"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    # Materialize the generated ids before they are read, so every task sees the same values.
    unique_vectors = Stored(
        deduplicated.withColumn("number", F.monotonically_increasing_id())
    )
    miss_rate = 1 - recall
    index = LatticeIndex.reaching(min_cosine, 1 - 0.9 * miss_rate, unique_vectors.count)
    search = _VectorSearch(
        index, max_hamming_distance(min_cosine, 0.1 * miss_rate), min_cosine
    )
    near_links = materialize(search.links(unique_vectors.rows))

    exact_links = unique_vectors.rows.select(
        "key", "first", (F.col("copies") - 1).alias("n_links")
    )
    link_counts = Stored(
        sum_by_key(["key"], exact_links, near_links.select("key", "n_links")).filter(
            "n_links > 0"
        )
    )
    joined = join_stored(
        rows.select("node", "key"), link_counts, "key", "left", spread_by="node"
    )
    node_counts = materialize(joined.drop("key"))
    edges = near_links.select("first", "reaches").union(
        node_counts.select("node", "first")
    )
    labels = component_labels(edges)
    component = F.coalesce("label", "node")
    return join_stored(node_counts, labels, "node", "left", spread_by="first").select(
        F.col("node").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def _vector_key() -> Column:
    """Return a 128-bit hash key shared by identical vectors, or null for unlinkable rows."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("node").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hash_parts = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "embedding")), 16, "0") for seed in (1, 2)
    ]
    return F.when(is_valid, F.unhex(F.concat(*hash_parts)))


@dataclass(frozen=True)
class _VectorSearch:
    index: LatticeIndex
    max_differing_bits: int
    min_cosine: float

    def links(self, unique_vectors: DataFrame) -> DataFrame:
        """Return ``(key, first, n_links, reaches)`` per vector and tile in which it has links."""
        ship_package(unique_vectors.sparkSession)
        hash_schema = "struct<cells: array<bigint>, sketch: array<bigint>>"
        hash_col = F.arrow_udf(lambda vectors: self._hash(vectors), hash_schema)(
            "embedding"
        )
        hashed_vectors = unique_vectors.withColumns(
            {"hashed": hash_col, "width": F.size("embedding")}
        )

        sketches = hashed_vectors.select("number", "width", "hashed.*")
        candidate_ids = Stored(
            self._meet(sketches, self._close, "number bigint").distinct()
        )
        candidates = join_stored(
            unique_vectors, candidate_ids, "number", spread_by="first"
        )
        hashed_candidates = candidates.withColumns(
            {"cells": hash_col["cells"], "width": F.size("embedding")}
        )
        schema = "key binary, first bigint, n_links bigint, reaches bigint"
        return self._meet(hashed_candidates, self._links, schema)

    def _meet(
        self, hashed_vectors: DataFrame, compare: Callable, schema: str
    ) -> DataFrame:
        """Compare the queries that probe each cell with the vectors indexed in it."""
        probes = F.posexplode("cells").alias("probe", "cell")
        queries = materialize(hashed_vectors).select("*", probes).drop("cells")
        indexed = queries.filter(F.col("probe") % (1 + self.index.probes) == 0)
        keys = ["cell", "width"]
        tiled = assign_tiles(queries, indexed, keys, "number", "number", _TILE_SIDE)
        return map_tiles(tiled, keys, compare, schema)

    def _hash(self, embeddings: pa.Array) -> pa.Array:
        widths = pc.list_value_length(embeddings).to_numpy()
        cells, sketches = [], []
        for width in np.unique(widths):
            vectors, norms = _to_scaled_matrix(embeddings.filter(widths == width))
            cells.append(self.index.cells(vectors / norms[:, None]))
            sketches.append(sign_sketches(vectors / norms[:, None]))
        list_arrays = [
            as_list_array(np.concatenate(parts).ravel(), len(widths))
            for parts in (cells, sketches)
        ]
        sorted_by_width = pa.StructArray.from_arrays(list_arrays, ["cells", "sketch"])
        return sorted_by_width.take(np.argsort(widths, kind="stable").argsort())

    def _close(self, queries: pa.RecordBatch, indexed: pa.RecordBatch) -> list | None:
        """Return the ids of vectors whose sketch is within the Hamming threshold of another's."""
        a, b = (
            as_matrix(side["sketch"]).view(np.uint64).T for side in (queries, indexed)
        )
        distances = sum(np.bitwise_count(x[:, None] ^ y) for x, y in zip(a, b))
        query_ids = queries["number"].to_numpy()
        indexed_ids = indexed["number"].to_numpy()
        is_close = (distances <= self.max_differing_bits) & (
            query_ids[:, None] != indexed_ids
        )
        if not is_close.any():
            return None
        return [
            np.union1d(
                query_ids[is_close.any(axis=1)], indexed_ids[is_close.any(axis=0)]
            )
        ]

    def _links(self, queries: pa.RecordBatch, indexed: pa.RecordBatch) -> list | None:
        batch = pa.concat_batches([queries, indexed])
        n_queries = len(queries)
        vectors, norms = _to_scaled_matrix(batch["embedding"])
        cosines = (
            vectors[:n_queries]
            @ vectors[n_queries:].T
            / np.outer(norms[:n_queries], norms[n_queries:])
        )
        ids = batch["number"].to_numpy()
        a, b = np.nonzero(
            (cosines >= self.min_cosine) & (ids[:n_queries, None] != ids[n_queries:])
        )
        if not len(a):
            return None
        rows, endpoints = np.unique(
            np.concatenate([a, b + n_queries]), return_inverse=True
        )
        cells = self.index.cells(vectors[rows] / norms[rows, None])
        table_index = indexed["probe"][0].as_py() // (1 + self.index.probes)
        a, b = rows[
            _drop_seen_pairs(endpoints.reshape(2, -1), cells, ids[rows], table_index)
        ]
        copies = batch["copies"].to_numpy()
        link_counts = np.bincount(a, copies[b], len(batch)) + np.bincount(
            b, copies[a], len(batch)
        )
        linked_rows, labels = local_component_labels(a, b)
        id_columns = [batch[name].take(linked_rows) for name in ("key", "first")]
        return [
            *id_columns,
            link_counts[linked_rows].astype(np.int64),
            batch["first"].take(labels),
        ]


def _drop_seen_pairs(
    pairs: np.ndarray, cells: np.ndarray, ids: np.ndarray, table_index: int
) -> np.ndarray:
    """Return the ``(query, indexed)`` pairs that did not collide in an earlier hash table.

    If two vectors probe each other's cell in this table, keep the pair with the lower query id.
    """

    def collides(
        query: np.ndarray, indexed: np.ndarray, table_index: int
    ) -> np.ndarray:
        return (cells[:, table_index][query] == cells[:, table_index, :1][indexed]).any(
            axis=1
        )

    for earlier_table in range(table_index):
        pairs = pairs[
            :,
            ~(collides(*pairs, earlier_table) | collides(*pairs[::-1], earlier_table)),
        ]
    return pairs[
        :, (ids[pairs[0]] < ids[pairs[1]]) | ~collides(*pairs[::-1], table_index)
    ]


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert vectors of equal dimension to a matrix, and return it with its row norms.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    and underflow when squaring.
    """
    values = as_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))
