"""Connected components of the co-star graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.network.casts import Casts, assign_group_ids
from plotlex.operators.components import component_labels
from plotlex.operators.skew import broadcast_or_salted_join
from plotlex.sources.scratch import Stored, materialize_result


def components(credits: DataFrame) -> DataFrame:
    """Return ``(actor_id, component_id, component_size)``; a component's id is its minimum actor id."""
    return materialize_result(_compute_components, credits).rows


def _compute_components(credits: DataFrame) -> DataFrame:
    casts = Casts(credits)
    # Contract each actor into one of their movies, which gains an edge to each of their others.
    actor_nodes = Stored(
        casts.roles.groupBy("actor_id").agg(
            F.min_by("movie_id", F.xxhash64("movie_id")).alias("node")
        )
    )
    labels = component_labels(
        casts.by_actor(casts.roles, actor_nodes.rows).select("movie_id", "node")
    )
    labelled = broadcast_or_salted_join(
        actor_nodes.rows,
        labels.rows,
        "node",
        "left",
        at_most=labels.count,
        spread_by="actor_id",
    )
    members = Stored(
        labelled.select("actor_id", F.coalesce("label", "node").alias("label"))
    )
    return assign_group_ids(members, "component")
