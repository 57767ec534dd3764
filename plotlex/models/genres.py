"""Genre prediction from plot words: single-label naive Bayes and a multi-label tagger."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotlex.models.holdout import is_held_out
from plotlex.operators.catalogue import genre_lists, explode_genres_with_total
from plotlex.operators.skew import salted_join
from plotlex.sources import paths
from plotlex.sources.scratch import materialize, materialize_result
from plotlex.sources.tables import write_table

# Log posteriors within this relative tolerance count as tied, to absorb floating-point error.
_TIE_TOLERANCE = 1e-13

# The tagger smooths a word's genre rate towards the base rate with a pseudo-count of _PRIOR_MOVIES,
# and shrinks its effect by half when the squared z-score equals _SHRINKAGE_MOVIES.
_PRIOR_MOVIES = 5
_SHRINKAGE_MOVIES = 8

# Scale factor for the tagger's evidence before it is added to a genre's prior log odds.
_EVIDENCE_GAIN = 3.0


@dataclass(frozen=True)
class _GenreModel:
    """Base class for models stored as two tables, keyed by (word, genre) and by genre."""

    words: DataFrame
    genres: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that ``fit`` saved in ``folder``."""
        return cls(
            *[
                spark.read.parquet(paths.join(folder, name))
                for name in ("words", "genres")
            ]
        )

    def _evidence(
        self, counts: DataFrame, contribution: Column, size: Column
    ) -> DataFrame:
        """Return one row per movie and model genre, with the genre's columns, ``evidence`` and ``size``.

        ``evidence`` sums ``contribution`` over the movie's words that have a model row for the genre.
        ``size`` sums ``size`` over the words that match a null-genre (total) row or are out of
        vocabulary.
        """
        joined = salted_join(counts, self.words, "word", "left", spread_by="movie_id")
        has_genre = F.col("genre").isNotNull()
        sums = joined.groupBy("movie_id", "genre").agg(
            F.sum(F.when(has_genre, contribution).otherwise(size)).alias("sum")
        )
        genre_entries = F.collect_list(F.when(has_genre, F.struct("genre", "sum")))
        movies = sums.groupBy("movie_id").agg(
            F.map_from_entries(genre_entries).alias("sums"),
            F.coalesce(F.sum(F.when(~has_genre, F.col("sum"))), F.lit(0)).alias("size"),
        )
        all_genres = self.genres.select(
            F.collect_list(F.struct(*self.genres.columns))
        ).scalar()
        movie_genres = movies.withColumn("labels", all_genres).select(
            *movies.columns, F.inline("labels")
        )
        evidence = F.coalesce(F.try_element_at("sums", F.col("genre")), F.lit(0))
        return movie_genres.withColumn("evidence", evidence).drop("sums")


def _labelled_term_frequencies(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Explode the term frequencies of labelled movies by genre, plus a null genre for totals."""
    joined = salted_join(counts, labels, "movie_id", spread_by="word")
    return joined.withColumn("genre", explode_genres_with_total())


def _example_counts(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labelled movies that have words as ``(genre, examples)``; a null genre is the total."""
    with_words = labels.join(
        counts.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    genres = with_words.select(explode_genres_with_total().alias("genre"))
    return genres.groupBy("genre").agg(F.count("*").alias("examples"))


class NaiveBayes(_GenreModel):
    """Multinomial naive Bayes with add-one smoothing; a movie counts towards each of its genres."""

    @classmethod
    def fit(cls, counts: DataFrame, labels: DataFrame, folder: str) -> Self:
        """Train on term frequencies and ``(movie_id, genres)``, and save the model."""
        grouped = _labelled_term_frequencies(counts, labels).groupBy("word", "genre")
        words = write_table(
            grouped.agg(F.sum("tf").alias("n")), paths.join(folder, "words")
        )
        word_totals = words.groupBy("genre").agg(F.sum("n").alias("n_words"))
        vocab_size = words.filter(F.col("genre").isNull()).select(F.count("*")).scalar()
        genres = _example_counts(counts, labels).join(word_totals, "genre")
        genres = genres.withColumn("vocabulary", vocab_size)
        return cls(words, write_table(genres, paths.join(folder, "genres")))

    def predict(self, counts: DataFrame) -> DataFrame:
        """Return ``(movie_id, genre, probability)`` for each movie's most likely genre.

        Ties go to the genre that sorts first, and out-of-vocabulary words are ignored. A word never
        seen with a genre adds zero to the sum of ``ln(n + 1)``, so only observed pairs are joined.
        """
        tf, n = F.col("tf"), F.col("n")
        movie_genres = self._evidence(
            counts, tf * F.log1p(n), size=F.when(n.isNotNull(), tf)
        )
        log_denominator = F.log(F.col("n_words") + F.col("vocabulary"))
        log_joint = (
            F.log("examples") + F.col("evidence") - F.col("size") * log_denominator
        )
        scored = movie_genres.withColumn("joint", log_joint).withColumn(
            "best", F.max("joint").over(Window.partitionBy("movie_id"))
        )
        log_ratio = F.col("joint") - F.col("best")
        is_best = -log_ratio <= _TIE_TOLERANCE * (1 + F.abs("best"))
        return scored.groupBy("movie_id").agg(
            F.min(F.when(is_best, F.col("genre"))).alias("genre"),
            (1 / F.sum(F.exp(log_ratio))).alias("probability"),
        )


class GenreTagger(_GenreModel):
    """One-vs-rest genre scorer based on the log odds ratios of a movie's words.

    Ratios with low support or low statistical significance are shrunk towards zero. This suppresses
    names and function words, so no stop word list is needed.
    """

    @classmethod
    def fit(cls, counts: DataFrame, labels: DataFrame, folder: str) -> Self:
        """Train on term frequencies and ``(movie_id, genres)``, and save the model."""
        doc_freqs = (
            _labelled_term_frequencies(counts, labels)
            .groupBy("word", "genre")
            .agg(F.count("*").alias("n"))
        )
        doc_freqs = materialize(
            doc_freqs.withColumn("df", F.max("n").over(Window.partitionBy("word")))
        )
        n = F.col("n")
        doc_freq = F.col("df")
        rate = F.col("rate")
        base_rates = _share_of_total(
            doc_freqs.groupBy("genre").agg(F.sum("n").alias("n")), "n", "rate"
        )
        with_rates = salted_join(
            doc_freqs, base_rates, "genre", "left", spread_by="word"
        )
        z_squared = (n - rate * doc_freq) ** 2 / (doc_freq * rate * (1 - rate))
        log_odds_ratio = _log_odds(
            (n + _PRIOR_MOVIES * rate) / (doc_freq + _PRIOR_MOVIES)
        ) - _log_odds(rate)
        effect = log_odds_ratio * z_squared / (z_squared + _SHRINKAGE_MOVIES)
        words = with_rates.select("word", "genre", effect.alias("effect"))
        genres = _share_of_total(_example_counts(counts, labels), "examples", "prior")
        return cls(
            write_table(words, paths.join(folder, "words")),
            write_table(genres, paths.join(folder, "genres")),
        )

    def predict(self, counts: DataFrame) -> DataFrame:
        """Return ``(movie_id, genre, score)`` for every genre, with scores between 0 and 1.

        The scores are suitable for ranking movies but are not calibrated probabilities.
        """
        movie_genres = self._evidence(counts, F.col("effect"), size=F.lit(1))
        logit = _log_odds(F.col("prior")) + _EVIDENCE_GAIN * F.col("evidence") / F.sqrt(
            "size"
        )
        return movie_genres.select(
            "movie_id", "genre", (1 / (1 + F.exp(-logit))).alias("score")
        )


def _share_of_total(
    genre_counts: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Divide ``input_col`` by the null-genre total, smoothed to lie strictly between 0 and 1."""
    total = genre_counts.select(F.max(input_col)).scalar()
    share = (F.col(input_col) + 0.5) / (total + 1)
    return genre_counts.filter(F.col("genre").isNotNull()).select(
        "genre", share.alias(output_col)
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def fill_missing_genres(
    term_frequencies: DataFrame, movies: DataFrame, folder: str
) -> DataFrame:
    """Train :class:`NaiveBayes` on labelled movies, and predict a genre for each unlabelled one."""
    return materialize_result(
        _predict_missing_genres, term_frequencies, movies, folder
    ).rows


def _predict_missing_genres(
    term_frequencies: DataFrame, movies: DataFrame, folder: str
) -> DataFrame:
    counts = materialize(term_frequencies)
    labels = materialize(genre_lists(movies))
    model = NaiveBayes.fit(counts, labels, folder)
    return model.predict(
        salted_join(counts, labels, "movie_id", "left_anti", spread_by="word")
    )


def score_held_out_genres(
    term_frequencies: DataFrame, movies: DataFrame, folder: str
) -> DataFrame:
    """Train a :class:`GenreTagger`; return ``(movie_id, genre, actual, score)`` for held-out movies."""
    return materialize_result(_score_holdout, term_frequencies, movies, folder).rows


def _score_holdout(
    term_frequencies: DataFrame, movies: DataFrame, folder: str
) -> DataFrame:
    counts = materialize(term_frequencies)
    labels = materialize(genre_lists(movies))
    model = GenreTagger.fit(counts, labels.filter(~is_held_out()), folder)
    scores = model.predict(counts.filter(is_held_out())).join(labels, "movie_id")
    actual = F.array_contains("genres", F.col("genre"))
    return scores.select("movie_id", "genre", actual.alias("actual"), "score")
