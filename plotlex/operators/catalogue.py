"""Deduplicated views of the catalogue, whose raw tables contain duplicate rows and ids.

Join these instead of the raw tables to avoid double-counting a re-release or a second role.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotlex.operators.skew import HotKeys, find_hot_keys, salted_join

# Approximate number of words in a plot, used as the row weight when detecting hot movies.
_WORDS_PER_PLOT = 100


def movie_attributes(movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, title, release_year)`` with each movie's minimum title and year."""
    return movies.groupBy("movie_id").agg(
        F.min("title").alias("title"), F.min("release_year").alias("release_year")
    )


def movie_years(movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, release_year)`` for movies with a non-null year."""
    return movie_attributes(movies.filter(F.col("release_year").isNotNull())).drop(
        "title"
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return distinct ``(movie_id, genre)`` pairs, without normalizing the genre labels."""
    genres = movies.select("movie_id", F.explode("genres").alias("genre"))
    return genres.filter(F.col("genre").isNotNull()).distinct()


def genre_lists(movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, genres)``: :func:`movie_genres` collected into one array per movie."""
    genres = movies.select(
        "movie_id", F.explode(F.array_compact("genres")).alias("genre")
    )
    return genres.groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))


def explode_genres_with_total() -> Column:
    """Explode the nullable ``genres`` array, adding a null row that represents "all genres"."""
    genres = F.coalesce("genres", F.array().cast("array<string>"))
    return F.explode(F.array_append(genres, F.lit(None).cast("string")))


def filter_identified_credits(credits: DataFrame) -> DataFrame:
    """Return the credits with a non-null ``movie_id`` and ``actor_id``."""
    return credits.filter(F.col("movie_id").isNotNull() & F.col("actor_id").isNotNull())


def roles(credits: DataFrame) -> DataFrame:
    """Return distinct non-null ``(movie_id, actor_id)`` pairs."""
    return filter_identified_credits(credits).select("movie_id", "actor_id").distinct()


def hot_movies(plots: DataFrame) -> HotKeys:
    """Find the movies with too much text for one task, estimated from ``movie_id`` counts alone."""
    return find_hot_keys(plots, "movie_id", _WORDS_PER_PLOT)


def join_plots(
    plots: DataFrame, movie_data: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join plots to ``movie_data`` on ``movie_id``, salting movies with many plots to avoid skew."""
    return salted_join(
        plots, movie_data, "movie_id", how, spread_by="plot_id", hot=hot_movies(plots)
    )


def join_roles(
    credits: DataFrame, movie_data: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join :func:`roles` to ``movie_data`` on ``movie_id``, salting large casts to avoid skew."""
    hot_keys = find_hot_keys(credits, "movie_id")
    return salted_join(
        roles(credits), movie_data, "movie_id", how, spread_by="actor_id", hot=hot_keys
    )
