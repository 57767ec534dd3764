"""Cast membership, skew-aware joins on it, and co-star pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.operators import catalogue
from plotlex.operators.skew import broadcast_or_salted_join, find_hot_keys
from plotlex.operators.tiles import tiled_join
from plotlex.sources.scratch import Stored


class Casts:
    """Materialized distinct ``(movie_id, actor_id)`` roles, with precomputed hot keys.

    Both join methods expect a lookup table with fixed-width rows, at most one per movie or actor.
    The role count is therefore an upper bound on its size when deciding whether to broadcast.
    """

    def __init__(self, credits: DataFrame):
        stored = Stored(catalogue.roles(credits))
        self.roles = stored.rows
        self.n_roles = stored.count
        self.hot_movies = find_hot_keys(self.roles, "movie_id")
        self.hot_actors = find_hot_keys(self.roles, "actor_id")

    def by_movie(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        at_most: int | None = None,
    ) -> DataFrame:
        """Join ``df``, which must have ``movie_id`` and ``actor_id``, to a per-movie lookup."""
        max_rows = self.n_roles if at_most is None else at_most
        return broadcast_or_salted_join(
            df,
            lookup,
            "movie_id",
            how,
            at_most=max_rows,
            spread_by="actor_id",
            hot=self.hot_movies,
        )

    def by_actor(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        at_most: int | None = None,
    ) -> DataFrame:
        """Join ``df``, which must have ``movie_id`` and ``actor_id``, to a per-actor lookup."""
        max_rows = self.n_roles if at_most is None else at_most
        return broadcast_or_salted_join(
            df,
            lookup,
            "actor_id",
            how,
            at_most=max_rows,
            spread_by="movie_id",
            hot=self.hot_actors,
        )

    def careers(self) -> DataFrame:
        """Return ``(actor_id, career)``, where ``career`` is the actor's movie count."""
        return self.roles.groupBy("actor_id").agg(F.count("*").alias("career"))

    def linking_roles(self) -> DataFrame:
        """Return ``(movie_id, actor_id, cast_size)`` for movies with at least two actors."""
        cast_sizes = self.roles.groupBy("movie_id").agg(F.count("*").alias("cast_size"))
        return self.by_movie(self.roles, cast_sizes.filter(F.col("cast_size") > 1))


def costar_pairs(credits: DataFrame) -> DataFrame:
    """Return ``(actor_a, actor_b, n_movies, jaccard)`` for each pair of actors who share a movie.

    ``jaccard`` is the Jaccard similarity of the two actors' sets of movies. The output is quadratic
    in the largest cast size, so pair generation for large casts is split across tasks.
    """
    casts = Casts(credits)
    members = casts.by_actor(casts.roles, casts.careers())
    left, right = (
        members.withColumnsRenamed(
            {"actor_id": f"actor_{side}", "career": f"career_{side}"}
        )
        for side in "ab"
    )
    pairs = tiled_join(left, right, ["movie_id"], "actor_a", "actor_b")
    n_shared = F.count("*")
    n_union = F.max(F.col("career_a") + F.col("career_b")) - n_shared
    return (
        pairs.filter(F.col("actor_a") < F.col("actor_b"))
        .groupBy("actor_a", "actor_b")
        .agg(n_shared.alias("n_movies"), (n_shared / n_union).alias("jaccard"))
    )


def assign_group_ids(members: Stored, prefix: str) -> DataFrame:
    """Convert ``(actor_id, label)`` to ``(actor_id, <prefix>_id, <prefix>_size)``.

    A group's id is its minimum actor id, regardless of the label that the algorithm assigned.
    """
    output_cols = [f"{prefix}_id", f"{prefix}_size"]
    groups = members.rows.groupBy("label").agg(F.min("actor_id"), F.count("*"))
    return broadcast_or_salted_join(
        members.rows,
        groups.toDF("label", *output_cols),
        "label",
        at_most=members.count,
        spread_by="actor_id",
    ).select("actor_id", *output_cols)
