"""Relevance ranking by BM25 (Robertson and Zaragoza, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.functions.numbers import score_sort_key
from plotlex.operators.catalogue import movie_attributes
from plotlex.operators.counts import count_by_document
from plotlex.operators.ranking import top_k
from plotlex.operators.skew import find_hot_keys, salted_join
from plotlex.operators.tokens import word_rows
from plotlex.search.terms import get_search_terms
from plotlex.sources import scratch


def rank_movies(
    searches: DataFrame,
    plots: DataFrame,
    stop_words: DataFrame,
    per_search: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return ``(search_id, place, movie_id, score)`` for each search's most relevant movies.

    ``k1`` controls term frequency saturation, and ``b`` controls the strength of document length
    normalization.
    """
    terms = get_search_terms(searches, "search_id", stop_words=stop_words)
    counts = scratch.materialize(_count_search_terms(plots, stop_words, terms))
    n_movies, n_words = counts.select(F.count_distinct("movie_id"), F.sum("tf")).first()
    avg_doc_length = n_words / n_movies if n_movies else 1.0

    postings = counts.filter(F.col("word").isNotNull())
    doc_freq, tf = F.count("*"), F.col("tf")
    idf_by_word = postings.groupBy("word").agg(
        F.log(1 + (n_movies - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    doc_lengths = counts.groupBy("movie_id").agg(F.sum("tf").alias("length"))
    tf_weight = (
        (k1 + 1) * tf / (tf + k1 * (1 - b + b * F.col("length") / avg_doc_length))
    )
    hits = salted_join(
        postings.join(doc_lengths, "movie_id"),
        terms.join(idf_by_word, "word"),
        "word",
        spread_by="movie_id",
        hot=find_hot_keys(postings, "word"),
    )
    scores = hits.groupBy("search_id", "movie_id").agg(
        F.sum(F.col("idf") * tf_weight).alias("score")
    )
    top_movies = top_k(
        scores, ["search_id"], [score_sort_key("score").desc(), "movie_id"], per_search
    )
    return top_movies.select("search_id", "place", "movie_id", "score")


def _count_search_terms(
    plots: DataFrame, stop_words: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute term frequencies, grouping all words that appear in no search under null.

    This yields both the postings and the document lengths in one pass with a small shuffle.
    """
    vocabulary = terms.select("word").distinct()
    tokens = word_rows(plots, "movie_id", stop_words=stop_words).withColumnRenamed(
        "word", "token"
    )
    tokens_with_terms = tokens.join(vocabulary, F.col("token") == F.col("word"), "left")
    return count_by_document(tokens_with_terms, "movie_id")


def with_titles(results: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each movie's ``title``, or null if it has none."""
    joined = results.join(movie_attributes(movies), "movie_id", "left")
    return joined.select(*results.columns, "title")
