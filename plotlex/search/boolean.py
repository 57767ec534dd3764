"""Boolean search: match documents that contain every required term and no excluded term."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotlex.operators.catalogue import genre_lists, explode_genres_with_total
from plotlex.operators.counts import count_by_document
from plotlex.operators.tokens import word_rows
from plotlex.search.terms import parse_searches


def match_documents(searches: DataFrame, plots: DataFrame, *doc_keys: str) -> DataFrame:
    """Return ``(search_id, *doc_keys, hits)``; plots with the same ``doc_keys`` form one document.

    ``hits`` counts the occurrences of the required terms. Candidates are the documents containing
    a search's anchor word; its remaining terms are then looked up by document and word.
    """
    satisfiable = parse_searches(searches).filter(
        ~F.arrays_overlap("wanted", "unwanted")
    )
    terms = satisfiable.withColumn(
        "word", F.explode(F.concat("wanted", "unwanted"))
    ).select(
        "search_id",
        "anchor",
        "word",
        F.array_contains("wanted", F.col("word")).alias("is_wanted"),
    )
    matched_tokens = word_rows(plots, *doc_keys).join(
        terms.select("word"), "word", "left_semi"
    )
    # The counts are read twice. These filters give both branches an identical plan, so Spark
    # reuses the shuffle instead of tokenizing every plot again.
    counts = count_by_document(matched_tokens, *doc_keys).filter(F.col("tf") > 0)
    for column in doc_keys:
        counts = counts.filter(F.col(column).isNotNull())
    candidates = counts.select(*doc_keys, F.col("word").alias("anchor")).join(
        terms, "anchor"
    )
    candidate_counts = candidates.join(counts, [*doc_keys, "word"], "left")
    results = candidate_counts.groupBy("search_id", *doc_keys).agg(
        F.sum("tf").alias("hits"),
        F.bool_and(F.col("is_wanted") == F.col("tf").isNotNull()).alias("matches"),
    )
    return results.filter("matches").drop("matches")


def match_movies(searches: DataFrame, plots: DataFrame) -> DataFrame:
    """Return ``(search_id, movie_id, hits)``, treating all plots of a movie as one document."""
    return match_documents(searches, plots, "movie_id")


def match_plots(searches: DataFrame, plots: DataFrame) -> DataFrame:
    """Return ``(search_id, plot_id, movie_id)``, matching each plot independently."""
    return match_documents(searches, plots, "plot_id", "movie_id").drop("hits")


def compute_genre_facets(matches: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(search_id, genre, n_movies, n_matches)`` for the output of :func:`match_movies`.

    ``n_matches`` counts all movies that match the search, including those without a genre.
    """
    matches_with_genres = matches.join(genre_lists(movies), "movie_id", "left")
    counts = (
        matches_with_genres.select(
            "search_id", explode_genres_with_total().alias("genre")
        )
        .groupBy("search_id", "genre")
        .agg(F.count("*").alias("n_movies"))
    )
    n_matches = F.max("n_movies").over(Window.partitionBy("search_id"))
    return counts.withColumn("n_matches", n_matches).filter(F.col("genre").isNotNull())
