"""Fuzzy detection of benchmark items in training texts using seed-and-extend alignment.

Rare word trigrams from the benchmark items serve as seeds. For each seed hit in a text, the
surrounding passage is aligned with the item using Smith-Waterman, which tolerates word
substitutions, insertions and deletions.

An n-gram is rare if its words are unlikely to co-occur by chance, based on corpus-wide unigram
counts, and if few items contain it. The n-gram's own corpus frequency is deliberately not used: an
item that has leaked into a million pages must still be detected.

Matching is a map-side hash join, so the corpus is never shuffled. Items are sent to the tasks in
shards of bounded size, and a larger benchmark requires one corpus scan per shard. Each shard's
leaks are materialized before the next shard is loaded, so only one shard is in memory at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.llm.alignment import MATCH, align
from plotlex.llm.batches import (
    Texts,
    rows_to_columns,
    aggregate_counters,
    flat_map_texts,
)
from plotlex.llm.words import (
    PUNCTUATION_TO_SPACE,
    KeySet,
    Words,
    distinct,
    fold,
    ngram_hashes,
    hash_slots,
)
from plotlex.operators.ranking import first_per_group
from plotlex.operators.skew import broadcast_or_salted_join
from plotlex.sources.scratch import Stored, read_union

SEED_WORDS = 3

# A rare trigram has at least _RARE_BITS of surprisal and occurs in at most _RARE_ITEMS items.
_RARE_BITS, _RARE_ITEMS = 24, 8

# An alignment scoring below _LEAST_MATCHES matching words is a leak only if it covers a whole item.
# One that reaches _SURE_MATCHES is a leak regardless of item length.
_LEAST_MATCHES, _SURE_MATCHES = 8, 16

# Longer items are split into sliding windows of this many words, with 50% overlap.
_WINDOW_WORDS = 100

_WORD_COUNTERS = 1 << 20

_LEAK_SCHEMA = "item_id bigint, similarity double, score bigint, start_word bigint, end_word bigint"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    shard_words: int = 2_000_000,
) -> DataFrame:
    """Return ``(doc_id, item_id, similarity, score, start_word, end_word)`` per item in a document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation.
    ``score`` is the best alignment score: 2 per matching word, -1 per edit. ``similarity`` is that
    score divided by the score of a verbatim copy, so 0.5 corresponds to half of the item, or all of
    it with every third word replaced. An alignment scoring the equivalent of 16 matching words is
    reported regardless of similarity. Items over 100 words are scored by their best 100-word window.

    Clean documents and null or empty texts produce no rows. Items with fewer than three words never
    match, and items or windows with identical words are reported under the smallest item id. Rows
    with the same id and text are deduplicated, and ties resolve to the earliest alignment. Null ids
    are preserved and other columns are ignored. Texts are searched in full, without truncation. The
    result is empty if either input is empty.
    """
    leaks = _compute_leaks(docs, benchmark, min_similarity, shard_words)
    ordering = [F.desc("similarity"), "start_word", F.desc("score"), "end_word"]
    return first_per_group(leaks, ["doc_id", "text_hash", "item_id"], ordering).drop(
        "text_hash"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    shard_words: int = 2_000_000,
) -> DataFrame:
    """Return the rows with no leaks according to :func:`find_leaks`, keeping all columns."""
    join_key = F.struct("doc_id", "text_hash").alias("identity")
    leaks = Stored(
        _compute_leaks(docs, benchmark, min_similarity, shard_words)
        .select(join_key)
        .distinct()
    )
    hashed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    # Only duplicate rows can skew the join key, and adaptive query execution splits those partitions.
    clean_docs = broadcast_or_salted_join(
        hashed_docs.select(join_key, "row"),
        leaks.rows,
        "identity",
        "left_anti",
        at_most=leaks.count,
        spread_by="identity",
        hot=(),
    )
    return clean_docs.select("row.*")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float, shard_words: int
) -> DataFrame:
    word_counts = aggregate_counters(docs, _count_words, _WORD_COUNTERS)
    surprisal = np.log2((word_counts.sum() + 1) / (word_counts + 1))

    item_windows = flat_map_texts(
        benchmark, _split_into_windows, "words binary", ["item_id"]
    )
    unique_windows = Stored(
        item_windows.groupBy("words").agg(
            F.min("item_id").cast("bigint").alias("item_id")
        ),
        n_bytes=F.sum(F.length("words")),
    )
    n_shards = max(
        math.ceil((unique_windows.measures["n_bytes"] or 0) / 8 / shard_words), 1
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def search_shard(shard: int) -> Stored:
        shard_windows = unique_windows.rows.filter(
            F.pmod(F.xxhash64("words"), F.lit(n_shards)) == shard
        )
        index = _SeedIndex(shard_windows.toArrow().sort_by("words"), surprisal)
        find_matches = partial(index.matches, min_similarity=min_similarity)
        return Stored(
            flat_map_texts(texts, find_matches, _LEAK_SCHEMA, ["doc_id", "text_hash"])
        )

    leaks = read_union([search_shard(shard) for shard in range(n_shards)])
    unique_windows.discard()
    return leaks


class _SeedIndex:
    """Inverted index from each seed to the item windows that contain it and its offsets in them."""

    def __init__(self, windows: pa.Table, surprisal: np.ndarray):
        self._items = windows["item_id"].to_pylist()
        self._words = [
            np.frombuffer(words, np.uint64) for words in windows["words"].to_pylist()
        ]
        ngrams = [ngram_hashes(words, SEED_WORDS) for words in self._words]
        all_ngrams = np.concatenate([np.empty(0, np.uint64), *map(distinct, ngrams)])
        unique_ngrams, window_counts = np.unique(all_ngrams, return_counts=True)

        postings = [np.empty((3, 0), np.int64)]
        for window_id, (words, window_ngrams) in enumerate(zip(self._words, ngrams)):
            word_surprisal = surprisal[hash_slots(words, len(surprisal))]
            ngram_surprisal = np.convolve(word_surprisal, np.ones(SEED_WORDS), "valid")
            ngram_ids = np.searchsorted(unique_ngrams, window_ngrams)
            offsets = _select_rarest_seeds(ngram_surprisal, window_counts[ngram_ids])
            postings.append(
                np.stack(np.broadcast_arrays(ngram_ids[offsets], window_id, offsets))
            )
        ngram_ids, self._stretch, self._place = np.unique(
            np.concatenate(postings, axis=1), axis=1
        )
        seed_ngram_ids, self._first, self._count = np.unique(
            ngram_ids, return_index=True, return_counts=True
        )
        self._seeds = KeySet(unique_ngrams[seed_ngram_ids])

    def matches(self, texts: Texts, min_similarity: float) -> list:
        """Return ``(text index, item_id, similarity, score, start, end)`` columns for all matches."""
        words = _words(texts)
        hashes, results = words.hashes(), []
        for row, window_id, start, end in self._passages(hashes, words.bounds):
            window, passage = self._words[window_id], hashes[start:end]
            capped_matches = min(min_similarity * len(window), _SURE_MATCHES)
            required_matches = max(capped_matches, min(len(window), _LEAST_MATCHES))
            passage_words = set(passage.tolist())
            if (
                sum(word in passage_words for word in window.tolist())
                < required_matches
            ):
                continue
            score, *span = align(window, passage)
            if score >= MATCH * required_matches:
                text_span = [offset + start - words.bounds[row] for offset in span]
                results.append(
                    (
                        row,
                        self._items[window_id],
                        score / MATCH / len(window),
                        score,
                        *text_span,
                    )
                )
        return rows_to_columns(results, 6)

    def _passages(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield padded candidate passages around seed hits as ``[row, window_id, start, end]``."""
        positions, seed_ids = self._seeds.find(ngram_hashes(hashes, SEED_WORDS))
        rows = np.searchsorted(bounds, positions, "right") - 1
        counts = np.where(
            positions + SEED_WORDS <= bounds[rows + 1], self._count[seed_ids], 0
        )
        hits = np.repeat(np.arange(len(positions)), counts)
        postings = (self._first[seed_ids] - np.cumsum(counts) + counts)[
            hits
        ] + np.arange(len(hits))
        diagonals = [
            rows[hits],
            self._stretch[postings],
            positions[hits] - self._place[postings],
        ]
        passage = None
        for row, window_id, window_start in np.unique(
            np.stack(diagonals, axis=1), axis=0
        ).tolist():
            length = len(self._words[window_id])
            start = max(window_start - length, bounds[row])
            end = min(window_start + 2 * length, bounds[row + 1])
            if passage and passage[:2] == [row, window_id] and start <= passage[3]:
                passage[3] = end
                continue
            if passage:
                yield passage
            passage = [row, window_id, start, end]
        if passage:
            yield passage


def _select_rarest_seeds(
    surprisal: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Return a window's seed offsets, relaxing both rarity thresholds so it always has seeds."""
    is_infrequent = window_counts <= max(_RARE_ITEMS, np.median(window_counts))
    return np.flatnonzero(
        is_infrequent
        & (surprisal >= min(_RARE_BITS, np.median(surprisal[is_infrequent])))
    )


def _words(texts: Texts) -> Words:
    return Words(list(map(fold, texts)), PUNCTUATION_TO_SPACE)


def _count_words(texts: Texts, table: np.ndarray) -> None:
    np.add.at(table, hash_slots(_words(texts).hashes(), len(table)), 1)


def _split_into_windows(texts: Texts) -> list:
    words, rows = _words(texts), []
    for row, item in enumerate(np.split(words.hashes(), words.bounds[1:-1])):
        if len(item) >= SEED_WORDS:
            last_start = max(len(item) - _WINDOW_WORDS, 0)
            starts = [*range(0, last_start, _WINDOW_WORDS // 2), last_start]
            rows += [
                (row, item[start : start + _WINDOW_WORDS].tobytes()) for start in starts
            ]
    return rows_to_columns(rows, 2)
