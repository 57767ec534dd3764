"""Pure-Python tokenization and helpers for brute-force reference versions of the Spark jobs."""

import re
from collections import Counter, defaultdict


def pieces(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", text or "")


def words(text: str | None) -> list[str]:
    return [token.lower() for token in re.findall(r"[^ \t\n\r\f,.\-]+", text or "")]


def count_words_by_movie(plots, stop_words=()) -> dict[int, Counter]:
    """Count words per movie from rows that start with plot id, movie id and text."""
    stop_set = {entry for (entry,) in stop_words}
    counts = defaultdict(Counter)
    for _, movie_id, text, *_ in plots:
        counts[movie_id].update(word for word in words(text) if word not in stop_set)
    return {
        movie_id: word_counts for movie_id, word_counts in counts.items() if word_counts
    }


def group_genres_by_movie(movies) -> dict[int, set[str]]:
    genres = defaultdict(set)
    for movie_id, _, _, labels in movies:
        genres[movie_id].update(label for label in labels or [] if label is not None)
    return {movie_id: labels for movie_id, labels in genres.items() if labels}


def make_plot_rows(texts) -> list[tuple]:
    """Build rows for the plots table, with one movie per text."""
    return [(i, i, text, None) for i, text in enumerate(texts)]
