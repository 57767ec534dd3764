"""Movie and genre summaries that combine title, cast and plot data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotlex.functions.dates import decade_of
from plotlex.functions.text import piece_count
from plotlex.operators import catalogue
from plotlex.operators.counts import sum_by_key
from plotlex.operators.portions import estimate_partition_count


def _aggregate_plot_totals(plots: DataFrame) -> DataFrame:
    return plots.groupBy("movie_id").agg(
        F.count("*").alias("n_plots"), F.sum(piece_count("text")).alias("total_words")
    )


def profiles(movies: DataFrame, credits: DataFrame, plots: DataFrame) -> DataFrame:
    """Return one row per movie in any input table, with title, year, cast size and plot totals.

    Each table is aggregated to one row per movie before the join, so fan-out cannot inflate counts.
    """
    cast_counts = (
        credits.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_credits"),
            F.count_distinct("actor_id").alias("n_actors"),
        )
    )
    return (
        catalogue.movie_attributes(movies)
        .join(cast_counts, "movie_id", "full")
        .join(_aggregate_plot_totals(plots), "movie_id", "full")
        .fillna(0, ["n_credits", "n_actors", "n_plots", "total_words"])
    )


def genre_decade_summary(
    movies: DataFrame, credits: DataFrame, plots: DataFrame
) -> DataFrame:
    """Return ``(genre, decade, n_movies, n_actors, total_words)``, where null keys mark subtotals.

    Only movies with a genre and a release year are included. A cube over exploded genres would
    count a movie once per genre in the subtotals. Instead, each movie is exploded into exactly one
    row for each cube cell it belongs to.
    """
    group_keys = ["genre", "decade"]

    def explode_cube_cells(df: DataFrame, column: str) -> DataFrame:
        decade_and_total = F.explode(F.array("decade", F.lit(None))).alias("decade")
        by_genre = df.withColumn("genre", catalogue.explode_genres_with_total())
        return by_genre.select(column, "genre", decade_and_total)

    movie_dimensions = (
        catalogue.genre_lists(movies)
        .join(catalogue.movie_years(movies), "movie_id")
        .select("movie_id", "genres", decade_of(F.col("release_year")).alias("decade"))
    )
    movie_totals = movie_dimensions.join(
        _aggregate_plot_totals(plots), "movie_id", "left"
    )
    by_movie = explode_cube_cells(movie_totals, "total_words").withColumn(
        "n_movies", F.lit(1)
    )
    # Repartition roles by actor before exploding them into cube cells to limit the rows per task.
    roles = catalogue.join_roles(credits, movie_dimensions).repartition(
        estimate_partition_count(credits), "actor_id"
    )
    by_actor = (
        explode_cube_cells(roles, "actor_id")
        .distinct()
        .select(*group_keys, F.lit(1).alias("n_actors"))
    )
    # Ensure the grand total row exists even if no movie qualifies.
    grand_total = movies.sparkSession.range(1).select(F.lit(0).alias("n_movies"))
    summary = sum_by_key(group_keys, by_movie, by_actor, grand_total)
    return summary.select(*group_keys, "n_movies", "n_actors", "total_words")


def compute_plot_length_quantiles(
    plots: DataFrame, movies: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``(genre, n_plots, p50, ...)`` with percentiles of plot length in tokens.

    Percentiles are computed from a histogram of lengths. A corpus of W words has fewer than
    sqrt(2 W) + 1 distinct lengths, so the histogram is as compact as a quantile sketch but exact.
    """
    length_counts = plots.groupBy(
        "movie_id", piece_count("text").alias("length")
    ).count()
    genre_window = Window.partitionBy("genre")
    histogram = (
        length_counts.join(catalogue.movie_genres(movies), "movie_id")
        .groupBy("genre", "length")
        .agg(F.sum("count").alias("count"))
        .withColumn("up_to", F.sum("count").over(genre_window.orderBy("length")))
        .withColumn("n_plots", F.sum("count").over(genre_window))
    )
    quantiles = [
        F.min(
            F.when(F.col("up_to") * 100 >= F.col("n_plots") * p, F.col("length"))
        ).alias(f"p{p}")
        for p in percentiles
    ]
    return histogram.groupBy("genre", "n_plots").agg(*quantiles)
