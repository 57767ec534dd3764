"""Community detection by label propagation on the bipartite actor-movie graph.

A movie with k actors adds 1 / (k - 1) to the edge weight of each pair, so every role has a total
weight of 1 and large casts create only weak edges. In each iteration, every movie votes for the
highest-scoring label in its cast. Iterations then alternate between moving each actor to the label
with the most support from their movies, and merging each community into the larger one to which it
is most strongly connected.

As in modularity, every score is penalised by the value expected from the label's size alone, so no
label takes over the graph. Labels propagate only along edges, so a community never spans connected
components.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotlex.functions.numbers import score_sort_key
from plotlex.network.casts import Casts, assign_group_ids
from plotlex.operators.skew import broadcast_or_salted_join, find_hot_keys
from plotlex.sources.scratch import Stored, materialize_result

# Bias towards the larger community when labels are equally frequent in a cast.
# This lets small communities grow quickly, until the size penalty outweighs it.
_LABEL_BIAS = 0.1


def detect_communities(credits: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return ``(actor_id, community_id, community_size)`` for every actor with a co-star.

    Iterates until the modularity gain falls below ``min_gain``, and returns the best assignment.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, not {min_gain}")
    return materialize_result(_propagate_labels, credits, min_gain).rows


def _propagate_labels(credits: DataFrame, min_gain: float) -> DataFrame:
    casts = Casts(credits)
    roles = Stored(casts.linking_roles())
    degrees = roles.rows.groupBy("actor_id").agg(F.count("*").alias("weight"))
    best = current = _CommunityAssignment(
        casts, roles, Stored(degrees.withColumn("label", F.col("actor_id")))
    )
    steps = [_CommunityAssignment.move_actors, _CommunityAssignment.merge_communities]
    for iteration, step in enumerate(cycle(steps), 1):
        previous = {best, current}
        current = _CommunityAssignment(casts, roles, materialize_result(step, current))
        gain = current.modularity - best.modularity
        if gain > 0:
            best = current
        for assignment in previous - {best}:
            assignment.discard()
        if gain < min_gain and iteration > len(steps):
            return assign_group_ids(best.labels, "community")


class _CommunityAssignment:
    """Materialized ``(actor_id, weight, label)`` rows, with the label that each movie votes for."""

    def __init__(self, casts: Casts, roles: Stored, labels: Stored):
        self.labels = labels
        self._hot_labels = find_hot_keys(self.labels.rows, "label", "weight")
        self._casts = casts
        self._n_roles = max(roles.count, 1)
        self._members = casts.by_actor(
            roles.rows, self.labels.rows, at_most=self.labels.count
        )
        self._backing = Stored(self._backed_labels(), excess=F.sum("excess"))
        self.modularity = (self._backing.measures["excess"] or 0.0) / self._n_roles

    def discard(self) -> None:
        """Delete this assignment's tables once it is neither the latest nor the best."""
        self.labels.discard()
        self._backing.discard()

    def _by_label(
        self, df: DataFrame, lookup: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        max_rows = self.labels.count
        hot_keys = self._hot_labels
        return broadcast_or_salted_join(
            df,
            lookup,
            "label",
            how,
            at_most=max_rows,
            spread_by=spread_by,
            hot=hot_keys,
        )

    def _shares(self) -> DataFrame:
        """Return each label's share of the total edge weight."""
        share = F.sum("weight") / self._n_roles
        return self.labels.rows.groupBy("label").agg(share.alias("share"))

    def _backed_labels(self) -> DataFrame:
        """Return each movie's vote (``backs``) and intra-community weight above chance (``excess``)."""
        label_counts = self._members.groupBy("movie_id", "cast_size", "label").agg(
            F.count("*").alias("n")
        )
        with_shares = self._by_label(label_counts, self._shares(), "inner", "movie_id")
        n = F.col("n")
        cast_size = F.col("cast_size")
        share = F.col("share")
        score = n - cast_size * share + _LABEL_BIAS * F.log(share)
        return with_shares.groupBy("movie_id").agg(
            _argmax(score, "label", "n", "share").alias("backs"),
            F.sum(n * (n - 1) / (cast_size - 1) - n * share).alias("excess"),
        )

    def _ties(self, *group_cols: str) -> DataFrame:
        """Sum each group's edge weight (``tie``) to every ``target`` label its movies vote for."""
        vote = F.col("backs")
        n_neighbours = vote.n - (vote.label == F.col("label")).cast("int")
        votes = self._casts.by_movie(
            self._members, self._backing.rows, at_most=self._backing.count
        )
        return votes.groupBy(*group_cols, vote.label.alias("target")).agg(
            F.sum(n_neighbours / (F.col("cast_size") - 1)).alias("tie"),
            F.max(vote.share).alias("target_share"),
        )

    def move_actors(self) -> DataFrame:
        """Return new labels, moving each actor to the best-scoring label their movies vote for."""
        gain = F.col("tie") - F.col("weight") * F.col("target_share")
        by_actor = self._ties("actor_id", "weight").groupBy("actor_id", "weight")
        return by_actor.agg(_argmax(gain, "target").target.alias("label"))

    def merge_communities(self) -> DataFrame:
        """Return new labels, merging each community into a larger one if the gain is positive."""
        gain = F.col("tie") - F.col("share") * self._n_roles * F.col("target_share")
        is_larger = (F.col("share") < F.col("target_share")) | (
            (F.col("share") == F.col("target_share"))
            & (F.col("label") < F.col("target"))
        )
        candidates = self._by_label(
            self._ties("label"), self._shares(), "inner", "target"
        )
        eligible = candidates.filter(is_larger & (gain > 0)).groupBy("label")
        merges = Stored(
            eligible.agg(_argmax(gain, "target").target.alias("target"))
        ).rows
        # Apply the mapping twice, in case a target has itself been merged into another community.
        labels = self.labels.rows
        for _ in range(2):
            with_targets = self._by_label(labels, merges, "left", "actor_id")
            labels = with_targets.withColumn(
                "label", F.coalesce("target", "label")
            ).drop("target")
        return labels


def _argmax(score: Column, label_col: str, *extra_cols: str) -> Column:
    """Aggregate to the highest-scoring row, breaking ties deterministically by label hash."""
    return F.max(
        F.struct(
            score_sort_key(score).alias("score"),
            F.xxhash64(label_col),
            label_col,
            *extra_cols,
        )
    )
