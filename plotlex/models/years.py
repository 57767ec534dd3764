"""Release year prediction from plot words.

Each word's effect (the ``pull`` column) is the mean standardised year of the movies containing it,
shrunk towards zero when it has low support or low statistical significance. A linear regression
then maps a movie's total effect to a year. The regression is fitted on leave-one-out word
statistics. Otherwise rare words would leak the target, and the slope would be far too small for
unseen movies.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plotlex.models.holdout import is_held_out
from plotlex.operators.catalogue import movie_years
from plotlex.operators.skew import hashed, salted_join
from plotlex.sources import paths
from plotlex.sources.scratch import Stored, materialize, materialize_result
from plotlex.sources.tables import write_table

# A word's mean is smoothed towards the global mean with a pseudo-count of _PRIOR_MOVIES,
# and shrunk by half when its squared z-score equals _HALF_TRUST.
_PRIOR_MOVIES = 5
_HALF_TRUST = 8

# Training years are clipped to these quantiles, because a few outliers are off by centuries.
_CLIP = (0.01, 0.99)

# The prediction used when there is no training data.
_FALLBACK_YEAR = 1990.0


@dataclass(frozen=True)
class YearModel:
    """Per-word effects (``words``) and a regression ``line``: slope, intercept, earliest, latest."""

    words: DataFrame
    line: Row

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that :meth:`fit` saved in ``folder``."""
        words, regression = (
            spark.read.parquet(paths.join(folder, name)) for name in ("words", "line")
        )
        return cls(words, regression.first())

    @classmethod
    def fit(cls, counts: DataFrame, years: DataFrame, folder: str) -> Self:
        """Train on term frequencies and ``(movie_id, release_year)``, and save the model."""
        quantiles = years.select(F.percentile("release_year", list(_CLIP))).first()[0]
        min_year, max_year = quantiles or (_FALLBACK_YEAR, _FALLBACK_YEAR)
        targets = years.select(
            "movie_id",
            _clip_year(F.col("release_year"), min_year, max_year).alias("year"),
        )
        examples = Stored(
            salted_join(
                counts.drop("tf"), hashed(targets), "movie_id", spread_by="word"
            ),
            mean=F.avg("year"),
            spread=F.stddev_pop("year"),
        )
        mean = examples.measures["mean"] or min_year
        stddev = examples.measures["spread"] or 1.0
        z_score = (F.col("year") - mean) / stddev

        words = examples.rows.groupBy("word").agg(
            F.count("*").alias("df"), F.sum(z_score).alias("offsets")
        )
        words = words.withColumn("pull", _shrunken_mean(F.col("offsets"), F.col("df")))
        words = write_table(words, paths.join(folder, "words"))

        leave_one_out_effect = _shrunken_mean(
            F.col("offsets") - z_score, F.col("df") - 1
        )
        movie_effects = (
            salted_join(examples.rows, hashed(words), "word", spread_by="movie_id")
            .groupBy("movie_id", "year")
            .agg(_total(leave_one_out_effect).alias("pull"))
        )
        regression = movie_effects.select(
            F.coalesce(F.regr_slope("year", "pull"), F.lit(0.0)).alias("slope"),
            F.coalesce(F.regr_intercept("year", "pull"), F.lit(mean)).alias(
                "intercept"
            ),
            F.lit(min_year).alias("earliest"),
            F.lit(max_year).alias("latest"),
        )
        return cls(words, write_table(regression, paths.join(folder, "line")).first())

    def predict(self, counts: DataFrame) -> DataFrame:
        """Return ``(movie_id, predicted_year)`` for every movie in a table of term frequencies."""
        word_effects = hashed(self.words.select("word", "pull"))
        joined = salted_join(counts, word_effects, "word", "left", spread_by="movie_id")
        year = self.line.intercept + self.line.slope * _total(
            F.coalesce("pull", F.lit(0.0))
        )
        return joined.groupBy("movie_id").agg(
            _clip_year(year, self.line.earliest, self.line.latest).alias(
                "predicted_year"
            )
        )


def _shrunken_mean(z_score_sum: Column, n_movies: Column) -> Column:
    """Return the shrunken mean of ``n_movies`` standardised years that sum to ``z_score_sum``."""
    z_squared = z_score_sum * z_score_sum / F.greatest(n_movies, F.lit(1))
    return (
        z_score_sum / (n_movies + _PRIOR_MOVIES) * z_squared / (z_squared + _HALF_TRUST)
    )


def _total(effect: Column) -> Column:
    """Sum a movie's word effects, scaled so that noise variance is independent of plot length."""
    return F.sum(effect) / F.sqrt(F.count("*"))


def _clip_year(year: Column, min_year: float, max_year: float) -> Column:
    return F.least(F.greatest(year, F.lit(min_year)), F.lit(max_year))


def estimate_years(
    term_frequencies: DataFrame, movies: DataFrame, folder: str
) -> DataFrame:
    """Return ``(movie_id, release_year, predicted_year)`` for undated and held-out movies.

    Held-out movies with a known year can be used to measure the prediction error.
    """
    return materialize_result(_predict_years, term_frequencies, movies, folder).rows


def _predict_years(
    term_frequencies: DataFrame, movies: DataFrame, folder: str
) -> DataFrame:
    counts = materialize(term_frequencies)
    years = materialize(movie_years(movies))
    train_years = years.filter(~is_held_out())
    model = YearModel.fit(counts, train_years, folder)
    unseen_counts = salted_join(
        counts, hashed(train_years), "movie_id", "left_anti", spread_by="word"
    )
    predictions = model.predict(unseen_counts).join(years, "movie_id", "left")
    return predictions.select("movie_id", "release_year", "predicted_year")
