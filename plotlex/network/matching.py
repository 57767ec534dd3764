"""Entity resolution for credits that have an actor name but no actor id.

The candidates are the actors credited under the same name elsewhere. Actors who share a name are
disambiguated by their *support*: the number of the movie's other actors they have also worked with
in another movie.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.functions import text
from plotlex.network.casts import Casts
from plotlex.operators.counts import sum_by_key
from plotlex.operators.tiles import tiled_join
from plotlex.sources.scratch import materialize, materialize_result


def match_credits(credits: DataFrame) -> DataFrame:
    """Return ``(movie_id, actor, n_candidates, support, actor_id)`` for each name without an id.

    Names match if they have the same words in the same order. ``actor_id`` is the candidate with
    the highest ``support``, or null if there is no candidate or there is a tie. Only ids present in
    the input count as evidence; inferred ids do not.
    """
    return materialize_result(_compute_matches, credits).rows


def _compute_matches(credits: DataFrame) -> DataFrame:
    normalized_name = F.array_join(text.words("actor"), " ").alias("name")
    valid_credits = credits.filter(
        F.col("movie_id").isNotNull() & text.has_words("actor")
    )
    has_id = F.col("actor_id").isNotNull()
    unresolved = materialize(
        valid_credits.filter(~has_id)
        .select("movie_id", "actor", normalized_name)
        .distinct()
    )
    known_actors = materialize(
        valid_credits.filter(has_id).select(normalized_name, "actor_id").distinct()
    )

    unresolved_names = unresolved.select("movie_id", "name").distinct()
    candidates = materialize(
        tiled_join(unresolved_names, known_actors, ["name"], "movie_id", "actor_id")
    )
    candidate_roles = candidates.select("movie_id", "actor_id").distinct()
    scored = candidates.join(
        _with_support(candidate_roles, Casts(credits)), candidate_roles.columns
    )
    # The top candidate is unique if the smallest and largest ids with the highest support are equal.
    min_best_id = F.min_by("actor_id", F.struct(-F.col("support"), "actor_id"))
    max_best_id = F.max_by("actor_id", F.struct("support", "actor_id"))
    best_matches = scored.groupBy("movie_id", "name").agg(
        F.count("*").alias("n_candidates"),
        F.max("support").alias("support"),
        F.when(min_best_id == max_best_id, min_best_id).alias("actor_id"),
    )
    matched = unresolved.join(best_matches, ["movie_id", "name"], "left")
    return matched.drop("name").fillna(0, ["n_candidates"])


def _with_support(candidate_roles: DataFrame, casts: Casts) -> DataFrame:
    """Add a ``support`` column to ``(movie_id, actor_id)`` rows.

    The intersection of two casts is computed once per pair of movies, by looking up the actors of
    the smaller cast in the larger. This avoids expanding a serial's cast for each of its candidates.
    """
    cast_sizes = casts.roles.groupBy("movie_id").agg(F.count("*").alias("cast_size"))
    roles = materialize(casts.by_movie(casts.roles, cast_sizes))
    other_roles = roles.selectExpr(
        "actor_id", "movie_id AS other_id", "cast_size AS other_size"
    )
    sized_candidates = casts.by_movie(candidate_roles, cast_sizes)
    candidate_movies = tiled_join(
        sized_candidates, other_roles, ["actor_id"], "movie_id", "other_id"
    )
    other_movies = materialize(candidate_movies.filter("movie_id != other_id"))

    pair_keys = ["movie_id", "other_id"]
    movie_pairs = other_movies.selectExpr(
        *pair_keys,
        "if(cast_size <= other_size, movie_id, other_id) AS smaller",
        "if(cast_size <= other_size, other_id, movie_id) AS larger",
    ).distinct()
    smaller_cast, larger_cast = (
        casts.roles.toDF(side, "colleague") for side in ("smaller", "larger")
    )
    lookups = tiled_join(movie_pairs, smaller_cast, ["smaller"], "larger", "colleague")
    shared_cast = materialize(
        lookups.join(larger_cast, larger_cast.columns).select(*pair_keys, "colleague")
    )

    costars = tiled_join(
        other_movies, shared_cast, pair_keys, "actor_id", "colleague"
    ).filter("actor_id != colleague")
    support_rows = (
        costars.select(*candidate_roles.columns, "colleague")
        .distinct()
        .drop("colleague")
    )
    return sum_by_key(
        candidate_roles.columns,
        candidate_roles,
        support_rows.withColumn("support", F.lit(1)),
    )
