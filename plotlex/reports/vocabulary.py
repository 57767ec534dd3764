"""Vocabulary statistics for the corpus, overall and by language, genre and release date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotlex.functions import text
from plotlex.functions.dates import decade_of
from plotlex.functions.numbers import score_sort_key
from plotlex.operators import catalogue
from plotlex.operators.counts import (
    sum_by_key,
    count_by_word,
    count_with_movies,
    term_frequencies,
    word_frequencies,
)
from plotlex.operators.ranking import (
    frequency_order,
    number_rows,
    running_totals,
    top_k,
)
from plotlex.operators.skew import with_group_totals
from plotlex.operators.tokens import mark_stop_words, word_rows
from plotlex.sources import scratch


def rank_words_by_language(documents: DataFrame) -> DataFrame:
    """Return ``(lang, word, freq, freq_rank)``, ranking all words per language, including null."""
    frequencies = word_frequencies(documents, "lang")
    return number_rows(frequencies, frequency_order(), "freq_rank", by=["lang"])


def compute_rank_coverage(frequencies: DataFrame) -> DataFrame:
    """Return ``(word, freq, freq_rank, coverage)``, with the cumulative corpus share by rank."""
    frequencies = scratch.materialize(frequencies)
    ranked = running_totals(
        frequencies,
        frequency_order(),
        {"freq_rank": F.lit(1), "covered": F.col("freq")},
    )
    coverage = F.col("covered") / frequencies.select(F.sum("freq")).scalar()
    return ranked.select("word", "freq", "freq_rank", coverage.alias("coverage"))


def dictionary(term_counts: DataFrame) -> DataFrame:
    """Aggregate term frequencies into per-word statistics and assign dense ids in word order.

    ``top_movie_id`` is the movie with the word's highest term frequency, ``max_tf``.
    """
    # Breaking ties first leaves only numeric comparisons, so both steps use hash aggregation.
    by_tf = term_counts.groupBy("word", "tf").agg(
        F.count("*").alias("n_movies"), F.min("movie_id").alias("movie_id")
    )
    word_stats = by_tf.groupBy("word").agg(
        F.sum(F.col("tf") * F.col("n_movies")).alias("freq"),
        F.sum("n_movies").alias("n_movies"),
        F.max("tf").alias("max_tf"),
        F.max_by("movie_id", "tf").alias("top_movie_id"),
    )
    with_ids = number_rows(word_stats, ["word"], "word_id", start=0)
    return with_ids.select(
        "word", "word_id", "freq", "n_movies", "max_tf", "top_movie_id"
    )


def compute_plot_lengths(plots: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(movie_id, n_plots, n_tokens, n_words, n_distinct, n_stop)`` for each movie.

    ``n_tokens`` counts whitespace-delimited tokens; the last three columns count words.
    """
    by_plot = plots.select(
        "movie_id",
        F.lit(1).alias("n_plots"),
        text.piece_count("text").alias("n_tokens"),
    )
    by_word = mark_stop_words(term_frequencies(plots), stop_words).select(
        "movie_id",
        F.col("tf").alias("n_words"),
        F.lit(1).alias("n_distinct"),
        F.when(F.col("is_stop"), F.col("tf")).alias("n_stop"),
    )
    return sum_by_key(["movie_id"], by_plot, by_word)


def find_stop_word_candidates(
    plots: DataFrame, stop_words: DataFrame, min_share: float = 0.05
) -> DataFrame:
    """Return ``(word, n_movies, freq, movie_share)`` for non-stop words found in many movies."""
    nonempty_movie_count = plots.filter(text.has_words("text")).select(
        F.count_distinct("movie_id")
    )
    word_stats = (
        term_frequencies(plots, stop_words)
        .groupBy("word")
        .agg(F.count("*").alias("n_movies"), F.sum("tf").alias("freq"))
    )
    shares = word_stats.withColumn(
        "movie_share", F.col("n_movies") / nonempty_movie_count.scalar()
    )
    return shares.filter(F.col("movie_share") >= min_share)


def find_distinctive_words(
    plots: DataFrame, movies: DataFrame, stop_words: DataFrame, per_genre: int = 25
) -> DataFrame:
    """Return ``(genre, place, word, freq, score)`` for each genre's most distinctive words.

    ``score`` is ``freq * ln(p / q)``, where ``p`` is the word's share of the genre and ``q`` its
    share of the corpus. Both are computed in one pass, with corpus counts under a null genre.
    """
    plots_with_genres = catalogue.join_plots(
        plots, catalogue.genre_lists(movies), "left"
    )
    tokens = word_rows(plots_with_genres, "genres", stop_words=stop_words)
    counts = scratch.materialize(
        count_by_word(
            tokens.withColumn("genre", catalogue.explode_genres_with_total()), "genre"
        )
    )
    genre_counts = counts.filter(F.col("genre").isNotNull())
    corpus_counts = counts.filter(F.col("genre").isNull())
    q = F.col("freq") / corpus_counts.select(F.sum("freq")).scalar()
    with_totals = with_group_totals(
        genre_counts, "genre", F.sum("freq").alias("genre_words"), spread_by="word"
    )
    with_corpus_share = with_totals.join(
        corpus_counts.select("word", q.alias("q")), "word"
    )
    p = F.col("freq") / F.col("genre_words")
    scored = with_corpus_share.withColumn(
        "score", F.col("freq") * F.log(p / F.col("q"))
    )
    top_words = top_k(
        scored, ["genre"], [score_sort_key("score").desc(), "word"], per_genre
    )
    return top_words.select("genre", "place", "word", "freq", "score")


def compute_trends_by_decade(plots: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(word, decade, freq, n_movies, per_million)`` over movies with a release year."""
    decades = catalogue.movie_years(movies).withColumn(
        "decade", decade_of(F.col("release_year"))
    )
    counts = scratch.materialize(
        count_with_movies(
            catalogue.join_plots(plots, decades),
            lambda docs, *keep_cols: word_rows(docs, "decade", *keep_cols),
            ["word", "decade"],
            catalogue.hot_movies(plots),
        )
    )
    with_totals = with_group_totals(
        counts, "decade", F.sum("freq").alias("decade_words"), spread_by="word"
    )
    per_million = F.col("freq") * 1e6 / F.col("decade_words")
    return with_totals.select(*counts.columns, per_million.alias("per_million"))


def compute_growth_by_year(plots: DataFrame, movies: DataFrame) -> DataFrame:
    """Return vocabulary growth as ``(release_year, n_words, n_distinct, n_new, vocabulary)``."""
    plots_with_year = catalogue.join_plots(plots, catalogue.movie_years(movies))
    # Both windows are small: each partition has at most one row per year.
    is_new = F.col("release_year") == F.min("release_year").over(
        Window.partitionBy("word")
    )
    word_counts = word_frequencies(plots_with_year, "release_year").withColumn(
        "is_new", is_new
    )
    yearly_stats = word_counts.groupBy("release_year").agg(
        F.sum("freq").alias("n_words"),
        F.count("*").alias("n_distinct"),
        F.count_if("is_new").alias("n_new"),
    )
    return yearly_stats.withColumn(
        "vocabulary", F.sum("n_new").over(Window.orderBy("release_year"))
    )
