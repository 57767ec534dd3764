"""N-grams, collocations, co-occurrences and phrase search.

Neighbouring words are read from each plot's token array, which avoids a self-join.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotlex.operators.catalogue import hot_movies
from plotlex.operators.counts import count_with_movies
from plotlex.operators.portions import repartition_if_large
from plotlex.operators.skew import find_hot_keys, salted_join
from plotlex.operators.tokens import (
    mark_stop_words,
    remove_stop_words,
    explode_words_with_position,
)
from plotlex.sources import scratch

_LINK_BUCKETS = 4096


def _word_at_offset(distance: int) -> Column:
    """Return the word ``distance`` positions ahead, or null past the end of the text."""
    return F.get("words", F.col("pos") + (distance - 1))


def _ngram(length: int) -> Column:
    """Return the n-gram of ``length`` words at this position, or null if too few words remain."""
    suffix_parts = [
        part
        for offset in range(1, length)
        for part in (F.lit(" "), _word_at_offset(offset))
    ]
    return F.concat("word", *suffix_parts)


def phrase_frequencies(
    plots: DataFrame, lengths: tuple[int, ...] = (2, 3), min_freq: int = 2
) -> DataFrame:
    """Return ``(phrase, n_words, freq, n_movies)`` for n-grams seen at least ``min_freq`` times."""

    def explode_ngrams(docs: DataFrame, *keep_cols: str) -> DataFrame:
        phrase = F.explode(F.array(*map(_ngram, lengths))).alias("phrase")
        return (
            explode_words_with_position(docs, *keep_cols)
            .select(*keep_cols, phrase)
            .filter("phrase IS NOT NULL")
        )

    # Sorting by length improves shuffle compression. The hash avoids string comparisons in the sort.
    sort_key = F.octet_length("phrase") * 2**32 + F.hash("phrase")
    counts = count_with_movies(
        plots, explode_ngrams, ["phrase"], hot_movies(plots), order=sort_key
    )
    n_words = F.array_size(F.split("phrase", " "))
    return counts.filter(F.col("freq") >= min_freq).select(
        "phrase", n_words.alias("n_words"), "freq", "n_movies"
    )


def nearby_word_pairs(
    plots: DataFrame, stop_words: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(first_word, second_word)`` for all pairs at most ``max_distance`` positions apart.

    Stop words count towards the distance but are excluded from the pairs.
    """
    next_words = F.slice("words", F.col("pos") + 1, max_distance)
    # Partition by plot_id, if present, so that duplicate texts are spread across tasks.
    plots = repartition_if_large(
        plots, "plot_id" if "plot_id" in plots.columns else "text"
    )
    contexts = explode_words_with_position(plots).select(
        "word", next_words.alias("ahead")
    )
    # An anti-join would be pushed below the projection, where rows still carry their full text.
    contexts = mark_stop_words(contexts, stop_words).filter(~F.col("is_stop"))
    pairs = contexts.select(
        F.col("word").alias("first_word"), F.explode_outer("ahead").alias("second_word")
    )
    return remove_stop_words(pairs.dropna(), stop_words, "second_word")


def collocations(
    plots: DataFrame, stop_words: DataFrame, min_freq: int = 5
) -> DataFrame:
    """Return ``(first_word, second_word, freq, pmi)``: bigrams with pointwise mutual information.

    Expected frequencies are computed from all adjacent pairs, including those below ``min_freq``.
    """
    word_cols = ["first_word", "second_word"]
    bigram_counts = scratch.materialize(
        nearby_word_pairs(plots, stop_words, 1)
        .groupBy(*word_cols)
        .agg(F.count("*").alias("freq"))
    )
    frequent = scored = bigram_counts.filter(F.col("freq") >= min_freq)
    for side, other in (word_cols, reversed(word_cols)):
        marginals = bigram_counts.groupBy(side).agg(
            F.sum("freq").cast("double").alias(f"{side}_total")
        )
        frequent_marginals = marginals.filter(F.col(f"{side}_total") >= min_freq)
        scored = salted_join(
            scored,
            frequent_marginals,
            side,
            spread_by=other,
            hot=find_hot_keys(frequent, side),
        )
    total_bigrams = bigram_counts.select(F.sum("freq").cast("double")).scalar()
    lift = (
        F.col("freq")
        * total_bigrams
        / (F.col("first_word_total") * F.col("second_word_total"))
    )
    return scored.select(*word_cols, "freq", F.log(lift).alias("pmi"))


def cooccurrences(
    plots: DataFrame, stop_words: DataFrame, max_distance: int = 5, min_freq: int = 3
) -> DataFrame:
    """Return ``(word_a, word_b, freq)`` for different words within ``max_distance`` positions."""
    pairs = nearby_word_pairs(plots, stop_words, max_distance)
    unordered_pairs = pairs.filter(F.col("first_word") != F.col("second_word")).groupBy(
        F.least("first_word", "second_word").alias("word_a"),
        F.greatest("first_word", "second_word").alias("word_b"),
    )
    return unordered_pairs.agg(F.count("*").alias("freq")).filter(
        F.col("freq") >= min_freq
    )


def find_phrases(
    plots: DataFrame, phrases: DataFrame, label_col: str, same_movie: bool = False
) -> DataFrame:
    """Return ``(label_col, plot_id, movie_id, pos)`` for the start of every phrase match.

    Matches may overlap. ``phrases`` has a unique ``label_col`` and a non-empty array of words,
    ``phrase``. With ``same_movie`` it also has a ``movie_id``, and each phrase is matched only
    against that movie's plots.

    Each bigram of a phrase (or its only word) is a join key, ``link``. Plots are equi-joined on
    these keys and the hits are grouped by the start position they imply. A position with a hit for
    every key is a match. Bigrams are selective even when their words are common, so the join
    produces little more than the actual matches.
    """
    scope_cols = ["movie_id"] if same_movie else []
    n_keys = F.greatest(F.array_size("phrase") - 1, F.lit(1))
    phrase_keys = phrases.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), n_keys - 1))
    ).select(
        label_col,
        *scope_cols,
        "offset",
        n_keys.alias("n_links"),
        F.array_join(F.slice("phrase", F.col("offset") + 1, 2), " ").alias("link"),
    )
    hits = (
        _match_within_movie(plots, phrase_keys)
        if same_movie
        else _explode_match_keys(plots).join(phrase_keys, "link")
    )
    start_pos = (F.col("pos") - F.col("offset")).alias("pos")
    hit_counts = hits.groupBy(
        label_col, "plot_id", "movie_id", start_pos, "n_links"
    ).count()
    return hit_counts.filter(F.col("count") == F.col("n_links")).drop(
        "count", "n_links"
    )


def _explode_match_keys(plots: DataFrame, *keep_cols: str) -> DataFrame:
    """Emit each unigram and bigram as a ``link`` join key, along with its position."""
    base_cols = ["plot_id", "movie_id", *keep_cols]
    match_key = F.explode(F.array(_ngram(1), _ngram(2)))
    return explode_words_with_position(plots, *base_cols).select(
        *base_cols, "pos", match_key.alias("link")
    )


def _match_within_movie(plots: DataFrame, phrase_keys: DataFrame) -> DataFrame:
    """Join plots to their own movie's phrase keys, which are too numerous to broadcast.

    To avoid shuffling every word, each plot is first joined to the bounded set of hash buckets that
    its movie's phrase keys fall in. N-grams outside those buckets are filtered out before the join.
    """
    bucket = F.pmod(F.hash("link"), F.lit(_LINK_BUCKETS))
    buckets = phrase_keys.groupBy("movie_id").agg(
        F.collect_set(bucket).alias("buckets")
    )
    join_on_movie = partial(
        salted_join, key="movie_id", spread_by="plot_id", hot=hot_movies(plots)
    )
    candidates = _explode_match_keys(join_on_movie(plots, buckets), "buckets").filter(
        F.array_contains("buckets", bucket)
    )
    return join_on_movie(candidates.drop("buckets"), phrase_keys, also_on=["link"])
