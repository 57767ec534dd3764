"""Smith-Waterman local alignment of word sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and exclusive end in ``passage``."""
    score, query_end, end = _find_best_cell(query, passage)
    # Align in reverse from the end to find the start without storing a traceback matrix.
    min_start = max(end - (1 + MATCH) * len(query), 0)
    _, _, length = _find_best_cell(
        query[:query_end][::-1], passage[min_start:end][::-1]
    )
    return score, end - length, end


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the first maximum of the scoring matrix as ``(score, row, column)``.

    With a linear gap penalty, gaps along a row reduce to a cumulative maximum, so each row takes
    only a few vectorized operations.
    """
    gap_penalties = -GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row_index, word in enumerate(query, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        column_index = int(row.argmax())
        if row[column_index] > best[0]:
            best = int(row[column_index]), row_index, column_index
    return best
