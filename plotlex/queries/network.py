"""Graph queries on the co-star network."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.network import casts
from plotlex.network.communities import detect_communities
from plotlex.network.components import components
from plotlex.network.distances import shortest_distances
from plotlex.network.matching import match_credits
from plotlex.network.pagerank import pagerank
from plotlex.queries.shared_sql import ROLES_CTE, WORD_PATTERN
from plotlex.sources.tables import Tables


def costar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the movies shared by each pair of actors."""
    return casts.costar_pairs(Tables(spark, tables_dir)["credits"])


COSTAR_PAIRS_SQL = f"""
WITH {ROLES_CTE},
members AS (SELECT *, count(*) OVER (PARTITION BY actor_id) AS career FROM roles)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS n_movies,
       count(*) / (a.career + b.career - count(*)) AS jaccard
FROM members a JOIN members b USING (movie_id)
WHERE a.actor_id < b.actor_id GROUP BY actor_a, actor_b, a.career, b.career"""


def actor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of the co-star graph."""
    return components(Tables(spark, tables_dir)["credits"])


def actor_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each actor's shortest-path distance from the most prolific actor."""
    return shortest_distances(Tables(spark, tables_dir)["credits"])


def actor_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank actors by PageRank in the co-star graph."""
    return pagerank(Tables(spark, tables_dir)["credits"])


def actor_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect communities of actors who frequently work together."""
    return detect_communities(Tables(spark, tables_dir)["credits"])


def credit_actor_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve name-only credits to actor ids, using shared co-stars to disambiguate."""
    return match_credits(Tables(spark, tables_dir)["credits"])


CREDIT_ACTOR_MATCHING_SQL = f"""
WITH {ROLES_CTE},
named AS (
    SELECT DISTINCT movie_id, actor, actor_id,
           list_transform(regexp_extract_all(actor, {WORD_PATTERN}), lambda word: lower(word)) AS name
    FROM credits WHERE movie_id IS NOT NULL AND len(name) > 0
),
candidates AS (
    SELECT DISTINCT asked.movie_id, asked.actor, known.actor_id
    FROM named asked LEFT JOIN named known ON known.name = asked.name AND known.actor_id IS NOT NULL
    WHERE asked.actor_id IS NULL
),
supported AS (
    SELECT *, CASE WHEN actor_id IS NOT NULL THEN (
        SELECT count(DISTINCT here.actor_id)
        FROM roles own JOIN roles met USING (movie_id)
        JOIN roles here ON here.actor_id = met.actor_id
        WHERE own.actor_id = c.actor_id AND own.movie_id <> c.movie_id
          AND here.movie_id = c.movie_id AND here.actor_id <> c.actor_id
    ) END AS own_support
    FROM candidates c
)
SELECT movie_id, actor, count(actor_id) AS n_candidates, best AS support,
       CASE WHEN count(*) FILTER (own_support = best) = 1
            THEN arg_max(actor_id, own_support) END AS actor_id
FROM (SELECT *, max(own_support) OVER (PARTITION BY movie_id, actor) AS best FROM supported)
GROUP BY movie_id, actor, best"""
