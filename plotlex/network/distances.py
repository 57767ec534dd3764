"""Degrees of separation, computed by breadth-first search (BFS) over the actor-movie graph.

The search materializes one table per level while it is in the core of the network. Beyond the core,
the unvisited graph splits into small connected components. These are independent, so each is fully
traversed within a single task, and a long chain needs no more iterations than a short one.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.network.casts import Casts
from plotlex.operators.components import component_labels
from plotlex.operators.skew import join_stored
from plotlex.sources.scratch import Stored, read_union, materialize_result

_LEVEL_SCHEMA = pa.schema(
    {"actor_id": pa.int64(), "distance": pa.int32(), "via": pa.int64()}
)


def shortest_distances(credits: DataFrame, centre: int | None = None) -> DataFrame:
    """Return ``(actor_id, distance, via_actor_id)`` for shortest paths from the actor ``centre``.

    ``centre`` defaults to the actor with the most movies. ``via_actor_id`` is the smallest id among
    the co-stars one step closer to it. ``distance`` and ``via_actor_id`` are null for unreachable
    actors. The search has no depth limit.
    """
    return materialize_result(_breadth_first_search, credits, centre).rows


def _breadth_first_search(credits: DataFrame, centre: int | None) -> DataFrame:
    casts = Casts(credits)
    movie_counts = Stored(casts.careers(), longest=F.max("career"))
    if centre is None:
        start = movie_counts.rows.orderBy(F.desc("career"), "actor_id").limit(1)
    else:
        start = movie_counts.rows.filter(F.col("actor_id") == centre)
    null_id = F.lit(None).cast("bigint")
    levels = [
        Stored(
            start.select("actor_id", F.lit(0).alias("distance"), null_id.alias("via"))
        )
    ]

    roles = casts.roles
    n_roles = casts.n_roles
    next_check_level = 2
    while (frontier := levels[-1]).count:
        frontier_movies = (
            casts.by_actor(roles, frontier.rows.drop("via"), at_most=frontier.count)
            .groupBy("movie_id", (F.col("distance") + 1).alias("distance"))
            .agg(F.min("actor_id").alias("via"))
        )
        max_movies = min(n_roles, frontier.count * movie_counts.measures["longest"])
        # A frontier that has stopped growing may have left the core, so try to finish the search
        # locally. Back off exponentially if the remaining components are still too large.
        if len(levels) >= next_check_level and frontier.count <= levels[-2].count:
            visited = read_union(levels).select("actor_id")
            unvisited = Stored(
                casts.by_actor(roles, visited, "left_anti", movie_counts.count)
            )
            roles = unvisited.rows
            n_roles = unvisited.count
            next_check_level = len(levels) * 3 // 2
            remaining_levels = _search_remaining_levels(
                casts, casts.by_movie(roles, frontier_movies, "left", max_movies)
            )
            if remaining_levels is not None:
                levels.append(remaining_levels)
                break
        neighbours = casts.by_movie(roles, frontier_movies, at_most=max_movies).groupBy(
            "actor_id", "distance"
        )
        level = neighbours.agg(F.min("via").alias("via"))
        # Any neighbour that was already visited must be in one of the last two levels.
        levels.append(
            Stored(level.join(read_union(levels[-2:]), "actor_id", "left_anti"))
        )

    distances = movie_counts.rows.join(read_union(levels), "actor_id", "left")
    return distances.select("actor_id", "distance", F.col("via").alias("via_actor_id"))


def _search_remaining_levels(casts: Casts, roles: DataFrame) -> Stored | None:
    """Return all remaining BFS levels, or None if a reachable component is too large for one task.

    ``roles`` holds the roles of unvisited actors, with ``distance`` and ``via`` set for the movies
    adjacent to the frontier.
    """
    spark = roles.sparkSession
    max_rows_per_task = settings.HOT_KEY_ROWS.get(spark)
    representatives = roles.groupBy("movie_id").agg(F.min("actor_id").alias("lead"))
    labels = component_labels(
        casts.by_movie(roles, representatives).select("actor_id", "lead")
    )
    labelled = join_stored(roles, labels, "actor_id", "left", spread_by="movie_id")
    component_roles = Stored(
        labelled.withColumn("label", F.coalesce("label", "actor_id"))
    ).rows
    sizes = component_roles.groupBy("label").agg(
        F.count("*").alias("size"), F.count("via").alias("doors")
    )
    components = Stored(
        sizes.filter("doors > 0"), largest=F.max("size"), total=F.sum("size")
    )
    if (components.measures["largest"] or 0) > max_rows_per_task:
        return None
    n_full_tasks = (components.measures["total"] or 0) // max_rows_per_task
    task_id = F.pmod(
        F.xxhash64("label"),
        F.lit(n_full_tasks + settings.get_shuffle_partitions(spark)),
    )
    reachable = join_stored(
        component_roles, components, "label", "left_semi", spread_by="actor_id"
    )
    by_task = reachable.withColumn("task", task_id).groupBy("task")
    return Stored(
        by_task.applyInArrow(
            _search_components_locally, "actor_id bigint, distance int, via bigint"
        )
    )


def _search_components_locally(roles: pa.Table) -> pa.Table:
    actors_by_movie = defaultdict(list)
    movies_by_actor = defaultdict(list)
    frontier_movies = {}
    visited = {}
    columns = (
        roles.select(["movie_id", "actor_id", "distance", "via"]).to_pydict().values()
    )
    for movie, actor, distance, via in zip(*columns):
        actors_by_movie[movie].append(actor)
        movies_by_actor[actor].append(movie)
        if via is not None:
            frontier_movies[movie] = distance, via
    while frontier_movies:
        # Expand in ascending (distance, via) order, so the first path to an actor or movie is best.
        level = {}
        for movie in sorted(frontier_movies, key=frontier_movies.get):
            for actor in actors_by_movie.pop(movie):
                if actor not in visited:
                    visited[actor] = level[actor] = frontier_movies[movie]
        frontier_movies = {}
        for actor, (distance, _) in sorted(level.items()):
            for movie in filter(actors_by_movie.__contains__, movies_by_actor[actor]):
                frontier_movies.setdefault(movie, (distance + 1, actor))
    return pa.table(
        [list(visited), *map(list, zip(*visited.values()))], schema=_LEVEL_SCHEMA
    )
