"""Topic modelling by non-negative matrix factorisation (Lee and Seung, 1999).

Each movie's TF-IDF vector is approximated by a non-negative mixture of topics. Each pass alternates
between updating the mixtures and updating the topics. Both factor matrices stay distributed.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.functions.matrices import nonnegative_fit
from plotlex.models.matrix import TermMatrix, transformed
from plotlex.operators.ranking import collect_ranked_list, top_k
from plotlex.sources import paths
from plotlex.sources.scratch import Stored, materialize, working_tables
from plotlex.sources.tables import write_table


@dataclass(frozen=True)
class Topics:
    """A fitted topic model: ``words`` (topic, word, weight) and ``mixtures`` (movie_id, topic, share).

    Weights sum to 1 per topic, and shares sum to 1 per movie. Zero entries are omitted.
    """

    words: DataFrame
    mixtures: DataFrame

    def labelled_mixtures(self, n_words: int = 10) -> DataFrame:
        """Return the mixtures with ``topic_words``, the highest-weighted words of each topic."""
        top_words = top_k(self.words, ["topic"], [F.desc("weight"), "word"], n_words)
        labels = top_words.groupBy("topic").agg(
            collect_ranked_list("word").alias("topic_words")
        )
        # Safe to broadcast: one row per topic.
        labelled = self.mixtures.join(F.broadcast(labels), "topic", "left")
        return labelled.select(*self.mixtures.columns, "topic_words")


def learn_topics(
    term_frequencies: DataFrame,
    folder: str,
    n_topics: int = 20,
    passes: int = 10,
    seed: int = 1,
) -> Topics:
    """Fit the topic model, and write the ``words`` and ``mixtures`` tables to ``folder``."""
    with working_tables():
        matrix = TermMatrix(materialize(term_frequencies), n_topics)
        # A high power makes the random initialisation sparse, so the topics start out distinct.
        initial_topics = transformed(
            matrix.random_factor("word", seed), lambda rows: rows**8
        )
        topics = Stored(matrix.alternate(initial_topics, nonnegative_fit, passes))
        gram = matrix.gram(topics.rows)
        # Rescale the coefficients to unit-norm topics so that they are comparable.
        coefficients = transformed(
            matrix.by_movie(topics.rows, with_copies=True),
            lambda products: nonnegative_fit(products, gram) * np.sqrt(gram.diagonal()),
        )
        return Topics(
            write_table(_word_weights(topics.rows), paths.join(folder, "words")),
            write_table(_shares(coefficients), paths.join(folder, "mixtures")),
        )


def _word_weights(topics: DataFrame) -> DataFrame:
    loadings = topics.select(
        "word", F.posexplode("vector").alias("topic", "load")
    ).filter("load > 0")
    # Safe to broadcast: one row per topic.
    totals = F.broadcast(loadings.groupBy("topic").agg(F.sum("load").alias("total")))
    weight = F.col("load") / F.col("total")
    return loadings.join(totals, "topic").select(
        "topic", "word", weight.alias("weight")
    )


def _shares(coefficients: DataFrame) -> DataFrame:
    """Normalise each movie's coefficients to sum to 1; an all-zero vector gets uniform shares."""
    total = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x)
    exploded = coefficients.withColumn("total", total).select(
        "*", F.posexplode("vector").alias("topic", "amount")
    )
    share = F.coalesce(F.try_divide("amount", "total"), 1 / F.array_size("vector"))
    return exploded.select("movie_id", "topic", share.alias("share")).filter(
        F.col("share") > 0
    )
