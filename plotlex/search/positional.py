"""Positional search: phrase matching, proximity matching and concordances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.functions.text import slice_words
from plotlex.operators.phrases import find_phrases
from plotlex.operators.tokens import explode_words_with_position
from plotlex.search.terms import get_search_terms, parse_searches


def match_phrases(searches: DataFrame, plots: DataFrame) -> DataFrame:
    """Return ``(search_id, plot_id, movie_id, n_matches, first_pos)`` for exact phrase matches."""
    matches = find_phrases(plots, parse_searches(searches), "search_id")
    return matches.groupBy("search_id", "plot_id", "movie_id").agg(
        F.count("*").alias("n_matches"), F.min("pos").alias("first_pos")
    )


def match_proximity(
    searches: DataFrame, plots: DataFrame, max_span: int = 20
) -> DataFrame:
    """Return ``(search_id, plot_id, span, first_pos)`` for the shortest span with all search terms.

    Only spans of up to ``max_span`` words and searches with two or more distinct terms qualify.
    A matching span must contain the anchor word, so only the context of each anchor is scanned.
    """
    pos, radius = F.col("pos"), max_span - 1
    eligible_searches = parse_searches(searches).filter(
        F.array_size("wanted").between(2, max_span)
    )
    contexts = explode_words_with_position(plots, "plot_id").select(
        "plot_id",
        "pos",
        F.col("word").alias("anchor"),
        slice_words("words", pos - radius, pos + radius).alias("around"),
    )
    # Join on the key alone first, so that "around" is evaluated only for anchor words.
    anchor_contexts = contexts.join(
        eligible_searches.select("anchor").distinct(), "anchor"
    )
    candidates = anchor_contexts.join(eligible_searches, "anchor").filter(
        F.array_size(F.array_except("wanted", "around")) == 0
    )
    context_start = F.greatest(pos - radius, F.lit(1))
    offset = F.col("first_pos") - context_start
    matching_spans = (
        candidates.withColumn("first_pos", F.explode(F.sequence(context_start, pos)))
        .filter(F.array_contains("wanted", F.get("around", offset)))
        .withColumn("run", F.slice("around", offset + 1, max_span))
        .filter(F.array_size(F.array_except("wanted", "run")) == 0)
    )
    span = F.array_max(
        F.transform("wanted", lambda word: F.array_position("run", word))
    )
    min_span = F.min(F.struct(span.cast("int").alias("span"), "first_pos"))
    shortest_spans = matching_spans.groupBy("search_id", "plot_id").agg(
        min_span.alias("shortest")
    )
    return shortest_spans.select("search_id", "plot_id", "shortest.*")


def build_concordance(
    searches: DataFrame, plots: DataFrame, stop_words: DataFrame, context_size: int = 5
) -> DataFrame:
    """Return each search term occurrence with its left and right context, skipping stop words."""
    pos = F.col("pos")
    occurrences = explode_words_with_position(plots, "plot_id").select(
        "plot_id",
        "pos",
        "word",
        F.array_join(slice_words("words", pos - context_size, pos - 1), " ").alias(
            "left_context"
        ),
        F.array_join(slice_words("words", pos + 1, pos + context_size), " ").alias(
            "right_context"
        ),
    )
    keywords = get_search_terms(searches, stop_words=stop_words)
    return occurrences.join(keywords, "word").select(*occurrences.columns)
