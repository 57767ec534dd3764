"""PageRank on the unweighted co-star network.

The graph is undirected, so the PageRank equations are symmetric and positive definite once they are
weighted by degree. The conjugate gradient method then solves them in about a third of the
iterations that power iteration takes. The variant used here needs one pass per iteration
(Chronopoulos and Gear, 1989).

Actors connected to the graph by the same set of movies are structurally equivalent (*twins*): they
have the same co-stars and the same score. Each equivalence class is collapsed into one
representative weighted by the class size, which reduces large overlapping casts to a few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.network.casts import Casts
from plotlex.operators.ranking import first_per_group
from plotlex.operators.skew import (
    find_hot_keys,
    join_stored,
    salted_join,
    with_group_totals,
)
from plotlex.operators.tiles import tiled_join
from plotlex.sources.scratch import (
    CachedJoinTable,
    Stored,
    materialize,
    materialize_result,
)


class _WeightedEdges:
    """Weighted edges for iterative message passing.

    Unless there are hot keys, the edges are cached by source so that they are not reshuffled.
    """

    def __init__(self, edges: DataFrame, source: str, target: str, weight: Column):
        self._rows = edges.select(source, target, weight).toDF(
            "source", "target", "weight"
        )
        self._hot = find_hot_keys(self._rows, "source")
        if not self._hot:
            n_partitions = settings.get_shuffle_partitions(edges.sparkSession)
            self._rows = CachedJoinTable(self._rows, "source", n_partitions).rows

    def send(self, values: DataFrame) -> DataFrame:
        """Return a weighted ``(target, value)`` message per edge, given one value per source."""
        lookup = values.toDF("source", "value").hint("merge")
        joined = salted_join(
            self._rows, lookup, "source", spread_by="target", hot=self._hot
        )
        return joined.select(
            "target", (F.col("value") * F.col("weight")).alias("value")
        )


class _CostarAggregator:
    """Sums a value over each actor's distinct co-stars without enumerating all co-star pairs.

    An actor's primary movie (``home_id``) is their movie with the largest cast. Its co-stars are
    summed through a per-movie total, as are those of any other movie whose cast is mostly outside
    the primary movie. Only the co-stars that these totals miss or overcount get an explicit edge,
    with a correction weight.
    """

    def __init__(self, credits: DataFrame):
        casts = Casts(credits)
        linking_roles = materialize(casts.linking_roles())
        self.twins = materialize(_group_equivalent_actors(linking_roles))
        representatives = self.twins.filter(F.col("actor_id") == F.col("twin_id")).drop(
            "twin_id"
        )
        roles = materialize(casts.by_actor(linking_roles, representatives))
        largest_movies = first_per_group(
            roles, ["actor_id"], [F.desc("cast_size"), "movie_id"]
        )
        primary_roles = materialize(
            largest_movies.select("actor_id", F.col("movie_id").alias("home_id"))
        )
        secondary_roles = materialize(
            casts.by_actor(roles.select("actor_id", "movie_id"), primary_roles).filter(
                "movie_id != home_id"
            )
        )

        # Flag the co-stars outside the primary cast once per (primary movie, movie), not per actor.
        pair_keys = ["home_id", "movie_id"]
        cast = roles.select("movie_id", F.col("actor_id").alias("costar_id"))
        primary_cast = cast.toDF("home_id", "costar_id").withColumn(
            "is_new", F.lit(False)
        )
        secondary_cast = materialize(
            tiled_join(
                secondary_roles.select(*pair_keys).distinct(),
                cast,
                ["movie_id"],
                "home_id",
                "costar_id",
            )
            .join(primary_cast, ["home_id", "costar_id"], "left")
            .fillna(True, "is_new")
        )
        is_mostly_new = (2 * F.count_if("is_new") > F.count("*")).alias("by_total")
        secondary_roles = materialize(
            secondary_roles.join(
                materialize(secondary_cast.groupBy(*pair_keys).agg(is_mostly_new)),
                pair_keys,
            )
        )
        pair_dfs = [
            tiled_join(actors, costars, pair_keys, "actor_id", "costar_id")
            for actors, costars in [
                (secondary_roles, secondary_cast.filter("is_new")),
                (
                    secondary_roles.filter("by_total"),
                    secondary_cast.filter("NOT is_new"),
                ),
            ]
        ]
        weight = F.max(F.col("is_new").cast("bigint")) - F.count_if("by_total")
        pairs = pair_dfs[0].unionByName(pair_dfs[1]).filter("actor_id != costar_id")
        corrections = pairs.groupBy("actor_id", "costar_id").agg(weight.alias("weight"))
        corrections = materialize(corrections.filter("weight != 0"))
        aggregated_roles = (
            secondary_roles.filter("by_total")
            .select("actor_id", "movie_id")
            .union(primary_roles)
        )

        self._to_movies = _WeightedEdges(roles, "actor_id", "movie_id", F.lit(1))
        self._from_movies = _WeightedEdges(
            aggregated_roles, "movie_id", "actor_id", F.lit(1)
        )
        self._from_listed = _WeightedEdges(
            corrections, "costar_id", "actor_id", F.col("weight")
        )
        # Each movie total includes the actor and their twins. Only the twins should count, and
        # only once across all totals.
        overcount = (1 + (F.col("count") - 1) * F.col("n_twins")).alias("surplus")
        actors = representatives.join(
            aggregated_roles.groupBy("actor_id").count(), "actor_id"
        )
        self.actors = Stored(
            actors.select("actor_id", "n_twins", overcount), total=F.sum("n_twins")
        )

    def with_sum(self, actors: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the sum of ``value`` over co-stars to :attr:`actors` or a table derived from it."""
        values = actors.select("actor_id", value * F.col("n_twins"))
        movie_totals = self._to_movies.send(values).groupBy("target").sum("value")
        messages = self._from_movies.send(movie_totals).union(
            self._from_listed.send(values)
        )
        sums = messages.groupBy("target").sum("value").toDF("actor_id", "summed")
        total = F.col("summed") - value * F.col("surplus")
        return (
            actors.join(sums.hint("merge"), "actor_id")
            .withColumn(output_col, total)
            .drop("summed")
        )


def _group_equivalent_actors(roles: DataFrame) -> DataFrame:
    """Return ``(actor_id, twin_id, n_twins)``: each actor's class representative and class size.

    The representative is the smallest actor id in the equivalence class.
    """
    hashes = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "movie_id"))) for seed in (1, 2)]
    fingerprints = materialize(
        roles.groupBy("actor_id").agg(F.concat_ws(" ", *hashes).alias("movies"))
    )
    aggregations = [F.min("actor_id").alias("twin_id"), F.count("*").alias("n_twins")]
    return with_group_totals(
        fingerprints, "movies", *aggregations, spread_by="actor_id"
    ).drop("movies")


def pagerank(
    credits: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``(actor_id, n_costars, score)`` for every actor with a co-star.

    Scores sum to about 1, and each has a relative error of at most ``tolerance``. Iteration stops
    once no residual exceeds ``tolerance`` times the teleport term, which guarantees this bound.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    return materialize_result(_compute_pagerank, credits, damping, tolerance).rows


def _compute_pagerank(
    credits: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    aggregator = _CostarAggregator(credits)
    teleport = 1 - damping
    degree = F.col("n_costars")
    residual = F.col("residual")
    a_residual = F.col("response")
    weight = F.col("n_twins") / degree

    # Scores are scaled to a mean of 1 while iterating. With A as the system matrix, the "response"
    # column holds A * residual and the "effect" column holds A * direction.
    actors = Stored(aggregator.with_sum(aggregator.actors.rows, F.lit(1), "n_costars"))
    state = actors.rows.withColumns(
        {
            "residual": F.lit(teleport),
            **dict.fromkeys(["score", "direction", "effect"], F.lit(0.0)),
        }
    )
    prev_norm_sq, prev_alpha = float("inf"), 1.0
    while True:
        summed = aggregator.with_sum(state, residual / degree, "response")
        prev_actors = actors
        actors = Stored(
            summed.withColumn("response", residual - damping * a_residual),
            worst=F.max(F.abs(residual)),
            size=F.sum(residual * residual * weight),
            curvature=F.sum(residual * a_residual * weight),
        )
        prev_actors.discard()
        if not actors.count or actors.measures["worst"] <= tolerance * teleport:
            break
        norm_sq = actors.measures["size"]
        beta = norm_sq / prev_norm_sq
        alpha = norm_sq / (actors.measures["curvature"] - beta * norm_sq / prev_alpha)
        prev_norm_sq, prev_alpha = norm_sq, alpha
        direction = residual + beta * F.col("direction")
        a_direction = a_residual + beta * F.col("effect")
        state = actors.rows.withColumns(
            {
                "direction": direction,
                "effect": a_direction,
                "score": F.col("score") + alpha * direction,
                "residual": residual - alpha * a_direction,
            }
        )
    score = (F.col("score") + residual) / (aggregator.actors.measures["total"] or 1)
    all_actors = join_stored(
        aggregator.twins.drop("n_twins"), actors, "twin_id", spread_by="actor_id"
    )
    return all_actors.select("actor_id", "n_costars", score.alias("score"))
