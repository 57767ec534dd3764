"""Autocomplete and spelling correction based on word frequencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotlex.functions.numbers import floor_div
from plotlex.operators.ranking import frequency_order, top_k
from plotlex.sources import scratch


def suggest_completions(
    frequencies: DataFrame, max_prefix: int = 4, per_prefix: int = 5
) -> DataFrame:
    """Return ``(prefix, place, word, freq)`` for the most frequent words with each short prefix."""
    prefix_lengths = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(max_prefix)))
    prefixes = frequencies.withColumn("length", F.explode(prefix_lengths)).select(
        F.left("word", "length").alias("prefix"), "word", "freq"
    )
    top_completions = top_k(prefixes, ["prefix"], frequency_order(), per_prefix)
    return top_completions.select("prefix", "place", "word", "freq")


def suggest_corrections(
    words: DataFrame, frequencies: DataFrame, max_distance: int = 2, per_word: int = 3
) -> DataFrame:
    """Return ``(unknown_word, place, suggestion, distance, freq)`` for out-of-vocabulary words.

    ``words`` must be distinct. Suggestions are ranked by edit distance, then frequency. The search
    is exact without a cross join (Li et al., "Pass-Join", 2011): when a word is split into
    ``max_distance + 1`` segments, at least one appears unchanged in any match, at nearly the same
    offset. An equi-join on segments generates the candidates.
    """
    vocabulary = scratch.materialize(frequencies)
    n_segments = max_distance + 1
    unknown_words = words.join(vocabulary, "word", "left_anti").select(
        F.col("word").alias("unknown_word"),
        F.length("word").alias("length"),
        F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("segment"),
    )
    query_segments = unknown_words.withColumn(
        "letters", _extract_segment("unknown_word", n_segments, F.lit(0))
    )

    alignments = vocabulary.select(
        "word", "freq", F.inline(_segment_alignments(max_distance))
    )
    vocabulary_segments = (
        alignments.withColumn("length", F.length("word") - F.col("growth"))
        .filter(F.col("length") > 0)
        .withColumn("letters", _extract_segment("word", n_segments, F.col("shift")))
    )
    distance = F.levenshtein("unknown_word", "word", max_distance)
    matches = (
        vocabulary_segments.join(query_segments, ["length", "segment", "letters"])
        .select("unknown_word", "word", distance.alias("distance"), "freq")
        .filter(F.col("distance") > 0)
        .distinct()
    )
    top_matches = top_k(
        matches, ["unknown_word"], ["distance", *frequency_order()], per_word
    )
    suggestion = F.col("word").alias("suggestion")
    return top_matches.select("unknown_word", "place", suggestion, "distance", "freq")


def _extract_segment(word_col: str, n_segments: int, shift: Column) -> Column:
    """Slice ``word_col`` at the ``segment`` bounds of a word of ``length``, offset by ``shift``."""
    start = floor_div(F.col("length") * F.col("segment"), n_segments)
    end = floor_div(F.col("length") * (F.col("segment") + 1), n_segments)
    return F.substr(
        word_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )


def _segment_alignments(max_distance: int) -> Column:
    """Enumerate the possible shifts of an unchanged segment in a word ``growth`` characters longer.

    At least one unchanged segment has no more edits before it than there are segments before it,
    and likewise after it. Each edit shifts it by at most one character.
    """
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        {"growth": length_diff, "segment": segment, "shift": shift}
        for length_diff in offsets
        for segment in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    return F.array(
        *[
            F.struct(*[F.lit(n).alias(name) for name, n in entry.items()])
            for entry in alignments
        ]
    )
