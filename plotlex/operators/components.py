"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the lowest-ranked of itself and its neighbours, under a new
pseudo-random ordering. The graph shrinks by a constant factor on average, so even a chain of n nodes
takes only about log n iterations, each cheaper than the last. Once the edge count is small enough,
the remaining graph is labelled in a single task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.operators.skew import broadcast_or_salted_join, with_group_totals
from plotlex.sources.scratch import Stored
from plotlex.sources.shipping import ship_package


def component_labels(input_edges: DataFrame) -> Stored:
    """Return ``(node, label)`` for every node that has an edge to another node.

    ``input_edges`` has two bigint columns. The label is the smallest node id in the component.
    """
    spark = input_edges.sparkSession
    ship_package(spark)
    edges = Stored(_deduplicate_edges(input_edges.toDF("a", "b")))
    merges = []
    while edges.count > settings.HOT_KEY_ROWS.get(spark):
        merges.append(Stored(_choose_merges(edges.rows, seed=len(merges))))
        contracted = Stored(_deduplicate_edges(_relabel_edges(edges.rows, merges[-1])))
        edges.discard()
        edges = contracted
    merges.append(
        Stored(
            edges.rows.coalesce(1).mapInArrow(
                _label_components_locally, "node bigint, label bigint"
            )
        )
    )
    edges.discard()
    if len(merges) == 1:
        return merges[0]
    components = Stored(_resolve_merges(merges))
    with_min_node = with_group_totals(
        components.rows, "label", F.min("node").alias("first"), spread_by="node"
    )
    labels = Stored(with_min_node.select("node", F.col("first").alias("label")))
    for table in (*merges, components):
        table.discard()
    return labels


def local_component_labels(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges ``src[i]``-``dst[i]`` and their component labels.

    The label is the smallest node id in the component.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _label_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = [column.to_numpy() for column in pa.concat_batches(batches).columns]
        yield pa.record_batch(
            list(local_component_labels(*endpoints)), names=["node", "label"]
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, label)``, mapping each node to the node it merges into.

    Nodes are ranked by a seeded hash, so the result is deterministic across task retries.
    """
    a_ranks_first = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_ranks_first, F.col("a")).otherwise(F.col("b")).alias("label"),
    )
    min_hash_label = F.min_by("label", F.xxhash64(F.lit(seed), "label"))
    return candidates.groupBy("node").agg(min_hash_label.alias("label"))


def _relabel_edges(edges: DataFrame, mapping: Stored) -> DataFrame:
    """Replace both endpoints of each edge with their labels from ``mapping``."""
    for endpoint, other in ("ab", "ba"):
        lookup = mapping.rows.toDF(endpoint, f"new_{endpoint}")
        edges = broadcast_or_salted_join(
            edges, lookup, endpoint, at_most=mapping.count, spread_by=other
        )
    return edges.select("new_a", "new_b").toDF("a", "b")


def _resolve_merges(merges: list[Stored]) -> DataFrame:
    """Compose the merge mappings into a final label per node, joining the smallest tables first."""
    labels = merges[-1].rows
    n_labels = merges[-1].count
    for mapping in reversed(merges[:-1]):
        final_labels = labels.toDF("label", "final")
        joined = broadcast_or_salted_join(
            mapping.rows,
            final_labels,
            "label",
            "left",
            at_most=n_labels,
            spread_by="node",
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
        n_labels = mapping.count
    return labels
