"""Reports on actors and the characters that they play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.functions import text
from plotlex.operators import catalogue
from plotlex.operators.counts import sum_by_key, union_by_name, sum_or_zero
from plotlex.operators.phrases import find_phrases
from plotlex.operators.ranking import first_per_group, frequency_order, top_k
from plotlex.operators.skew import join_stored, salted_join, with_group_totals
from plotlex.operators.tiles import tiled_join
from plotlex.sources import scratch

# Maximum distinct words for a movie's full vocabulary to be packed and joined to its actors.
_PACKED_WORDS = 10_000

# Target number of term frequency rows for each task to pack or aggregate.
_COUNTS_PER_TASK = 1_000_000


def build_filmographies(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per actor: canonical name, movie count, first and last year, and ``titles``.

    Titles are ordered by year (nulls last), then by movie id. Each (actor, year) group is sorted
    separately, so the final per-actor aggregation only concatenates the sorted arrays.
    """
    actor_movies = catalogue.join_roles(
        credits, catalogue.movie_attributes(movies), "left"
    )
    title_struct = F.when(F.col("title").isNotNull(), F.struct("movie_id", "title"))
    by_year = actor_movies.groupBy("actor_id", "release_year").agg(
        F.count("*").alias("n_movies"),
        F.sort_array(F.collect_list(title_struct))["title"].alias("titles"),
    )
    year_struct = F.struct(F.col("release_year").isNull(), "release_year", "titles")
    filmographies = by_year.groupBy("actor_id").agg(
        F.sum("n_movies").alias("n_movies"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.flatten(F.sort_array(F.collect_list(year_struct))["titles"]).alias("titles"),
    )
    return filmographies.join(
        get_canonical_actor_names(credits), "actor_id", "left"
    ).select("actor_id", "actor", "n_movies", "first_year", "last_year", "titles")


def get_canonical_actor_names(credits: DataFrame) -> DataFrame:
    """Return ``(actor_id, actor)`` with the most frequent name, breaking ties lexicographically."""
    named_credits = catalogue.filter_identified_credits(credits).filter(
        F.col("actor").isNotNull()
    )
    name_counts = named_credits.groupBy("actor_id", "actor").count()
    return first_per_group(name_counts, ["actor_id"], [F.desc("count"), "actor"]).drop(
        "count"
    )


def character_mentions(credits: DataFrame, plots: DataFrame) -> DataFrame:
    """Count how often each character is mentioned in its movie's plots.

    Returns ``(movie_id, character_name, n_mentions, n_plots)``. A mention is an exact phrase match
    on the character's name. Lead roles typically have many mentions, and extras have none.
    """
    character_key = ["movie_id", "character_name"]
    characters = (
        credits.filter(F.col("movie_id").isNotNull() & text.has_words("character_name"))
        .select(*character_key)
        .distinct()
    )
    name_phrases = characters.withColumn("phrase", text.words("character_name"))
    mentions_by_plot = (
        find_phrases(plots, name_phrases, "character_name", same_movie=True)
        .groupBy(*character_key, "plot_id")
        .agg(F.count("*").alias("n_mentions"), F.lit(1).alias("n_plots"))
    )
    return sum_by_key(character_key, characters, mentions_by_plot.drop("plot_id"))


def get_top_words_by_actor(
    credits: DataFrame, term_frequencies: DataFrame, per_actor: int = 5
) -> DataFrame:
    """Return ``(actor_id, place, word, freq)`` for the top words across each actor's movies.

    For most actors, their movies' words are packed into a few strings and aggregated in one task.
    Skewed actors, those with a very large movie or filmography, are aggregated across many tasks.
    The result is exact.
    """
    spark = credits.sparkSession
    counts = scratch.Stored(term_frequencies)
    vocab_sizes = counts.rows.groupBy("movie_id").agg(F.count("*").alias("n_distinct"))
    vocab_sizes = scratch.materialize(vocab_sizes)
    hot_key_threshold = settings.HOT_KEY_ROWS.get(spark)
    is_packable = (F.col("main_size") <= _PACKED_WORDS) & (
        F.col("career_size") <= hot_key_threshold
    )
    roles = scratch.Stored(
        _get_roles_with_largest_movie(credits, vocab_sizes),
        handed=F.sum(F.when(is_packable, F.col("n_distinct"))),
    )

    def filter_counts_by_movie(movies: DataFrame, how: str) -> DataFrame:
        movie_ids = scratch.Stored(movies.select("movie_id").distinct())
        return join_stored(counts.rows, movie_ids, "movie_id", how, spread_by="word")

    small_movie_counts = filter_counts_by_movie(
        vocab_sizes.filter(F.col("n_distinct") > _PACKED_WORDS), "left_anti"
    )
    regular_totals = _sum_word_counts_by_actor(
        roles.rows.filter(is_packable).select("actor_id", "movie_id"),
        _repartition_by_volume(small_movie_counts, "movie_id", counts.count),
        roles.measures["handed"] or 0,
    )
    skewed_roles = roles.rows.filter(~is_packable).select(
        "actor_id", "movie_id", "main_id"
    )
    skewed_counts = scratch.materialize(
        filter_counts_by_movie(skewed_roles, "left_semi")
    )
    skewed_totals = _sum_candidate_word_counts(skewed_roles, skewed_counts, per_actor)
    top_words = [
        top_k(totals, ["actor_id"], frequency_order(), per_actor)
        for totals in (regular_totals, skewed_totals)
    ]
    return union_by_name(*top_words).select("actor_id", "place", "word", "freq")


def _repartition_by_volume(df: DataFrame, key: str, n_counts: int) -> DataFrame:
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_counts // _COUNTS_PER_TASK, min_partitions), key)


def _sum_word_counts_by_actor(
    roles: DataFrame, counts: DataFrame, n_exploded_rows: int
) -> DataFrame:
    """Return ``(actor_id, word, freq)``, shuffling packed strings instead of one row per word."""
    words = F.array_join(F.collect_list("word"), " ").alias("words")
    packed = counts.groupBy("movie_id", "tf").agg(words)
    joined = salted_join(roles, packed.hint("merge"), "movie_id", spread_by="actor_id")
    word = F.explode(F.split("words", " ")).alias("word")
    unpacked = _repartition_by_volume(joined, "actor_id", n_exploded_rows).select(
        "actor_id", "tf", word
    )
    return unpacked.groupBy("actor_id", "word").agg(F.sum("tf").alias("freq"))


def _sum_candidate_word_counts(
    roles: DataFrame, counts: DataFrame, per_actor: int
) -> DataFrame:
    """Return ``(actor_id, word, freq)`` for the words that could be in an actor's top k.

    Joining every actor to every word of their movies would multiply a serial's large vocabulary
    by its large cast. To avoid that fan-out, an actor's *main* movie, the one with the most
    distinct words, is never joined in full. A word that occurs only there cannot reach the actor's
    top k unless it is in that movie's own top k. The candidates are therefore those top words plus
    the words of the actor's other movies, and the main movie's counts are looked up only for them.
    """
    is_main = F.col("movie_id") == F.col("main_id")
    other_candidates = tiled_join(
        counts, roles.filter(~is_main), ["movie_id"], "word", "actor_id"
    )
    main_counts = counts.withColumnsRenamed({"movie_id": "main_id", "tf": "main_tf"})
    main_top_words = top_k(
        main_counts, ["main_id"], [F.desc("main_tf"), "word"], per_actor
    )
    main_candidates = salted_join(
        roles.filter(is_main), main_top_words, "main_id", spread_by="actor_id"
    )

    candidates = (
        union_by_name(other_candidates, main_candidates)
        .groupBy("actor_id", "main_id", "word")
        .agg(sum_or_zero("tf").alias("other_tf"))
    )
    # Both sides are shuffled only for this join, so AQE can split skewed partitions.
    return candidates.join(main_counts, ["main_id", "word"], "left").select(
        "actor_id",
        "word",
        (F.col("other_tf") + F.coalesce("main_tf", F.lit(0))).alias("freq"),
    )


def _get_roles_with_largest_movie(
    credits: DataFrame, vocab_sizes: DataFrame
) -> DataFrame:
    """Return roles in movies that have words, with ``main_id``, ``main_size`` and ``career_size``."""
    roles = scratch.materialize(catalogue.join_roles(credits, vocab_sizes))
    aggregates = [
        F.max(F.struct("n_distinct", "movie_id"))["movie_id"].alias("main_id"),
        F.max("n_distinct").alias("main_size"),
        F.sum("n_distinct").alias("career_size"),
    ]
    return with_group_totals(roles, "actor_id", *aggregates, spread_by="movie_id")
