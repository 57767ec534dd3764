"""Text deobfuscation with a noisy-channel model.

The channel can replace a letter with a look-alike (``1d10t``) or a homoglyph from another script,
insert separators between letters (``i.d.i.o.t``) or repeat letters (``idiooot``). Each candidate
decoding of a span is a path through a character lattice, and the Viterbi algorithm finds the most
likely path under the channel model and a character language model. Text with no sign of
obfuscation has a single path and is passed through.
"""

import string
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from plotlex.llm.batches import Texts, add_columns, aggregate_counters
from plotlex.llm.words import distinct, fold

# Maps leetspeak digits and symbols to the letters they can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Look-alikes that are treated as ordinary punctuation unless followed by a letter.
_AMBIGUOUS_PUNCTUATION = "!|+*"

# Cyrillic and Greek letters that resemble Latin letters in either lowercase or uppercase.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіј", "abekmhopctyxsij", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeikvoptux", strict=True)),
}

# Separators allowed between the letters of a spaced-out word, and their maximum run length.
_SPACERS, _WIDEST_GAP = " .-_,/~*+|", 3

# Channel edit costs, as negative log probabilities. Separators are expected between spaced-out
# letters, so dropping one is much cheaper than treating it as a word boundary.
_SUBSTITUTED = 1.5
_SPACED = 0.05
_WORD_ENDED = 3.0
_REPEATED = 1.0

# Cost of leaving a homoglyph unchanged in a word that also contains Latin letters.
_MIXED_SCRIPT_COST = 8.0

# A doubled letter is considered unlikely if its language model cost exceeds this threshold.
_SURPRISAL_THRESHOLD = 5.0

# The model's alphabet is a-z, plus one symbol each for other letters, digits and word boundaries.
_OTHER_LETTER, _DIGIT, _BOUNDARY = 26, 27, 28
_SYMBOL_BITS, _ORDER = 5, 4
_N_CONTEXTS = 1 << _SYMBOL_BITS * (_ORDER - 1)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Words are modelled independently, each starting from a context of boundary symbols only.
_WORD_START_CONTEXT = sum(_BOUNDARY << _SYMBOL_BITS * n for n in range(_ORDER - 1))

_LETTER, _LOOK_ALIKE, _SIGN = 1, 2, 3

# Decoder LRU cache limits: the number of cached spans, and the longest cacheable span in bytes.
_REMEMBERED_STRETCHES = 100_000
_REMEMBERED_BYTES = 64


def _build_byte_table(
    values: dict[str, int], other_ascii: int, not_ascii: int
) -> bytes:
    """Build a ``bytes.translate`` table that maps every character of a key to that key's value."""
    value_by_byte = {
        ord(char): value for chars, value in values.items() for char in chars
    }
    return bytes(
        value_by_byte.get(byte, other_ascii if byte < 128 else not_ascii)
        for byte in range(256)
    )


_SYMBOL_TABLE = _build_byte_table(
    {letter: n for n, letter in enumerate(string.ascii_lowercase)}
    | {string.digits: _DIGIT},
    other_ascii=_BOUNDARY,
    not_ascii=_OTHER_LETTER,
)
_CHAR_CLASS_TABLE = _build_byte_table(
    {
        string.ascii_lowercase: _LETTER,
        "".join(LOOK_ALIKES): _LOOK_ALIKE,
        _AMBIGUOUS_PUNCTUATION: _SIGN,
    },
    other_ascii=0,
    not_ascii=_LETTER,
)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on the words in ``docs``, returning costs by context and symbol.

    The model uses Witten-Bell interpolation for smoothing and takes 4 MB regardless of corpus size.
    """
    n_symbols = 1 << _SYMBOL_BITS
    counts = aggregate_counters(docs, _count_character_ngrams, _N_CONTEXTS * n_symbols)
    counts = counts.reshape((n_symbols,) * _ORDER)
    probabilities = np.full(n_symbols, 1 / n_symbols)
    for n_marginalized in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_marginalized)))
        n_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        total = ngram_counts.sum(axis=-1, keepdims=True)
        probabilities = (ngram_counts + n_distinct * probabilities) / (
            total + n_distinct
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def deobfuscate(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add a ``restored`` column with each text's most likely lowercase decoding (empty if null)."""
    return add_columns(
        docs, lambda texts: [Decoder.of(model).restore(texts)], "restored string"
    )


class Decoder:
    """Viterbi decoder for a single character model, with an LRU cache of decoded spans."""

    _latest: "Decoder | None" = None

    def __init__(self, model: np.ndarray):
        self._model = model
        self._costs = memoryview(model)
        self._recall = lru_cache(maxsize=_REMEMBERED_STRETCHES)(self._viterbi)

    @classmethod
    def of(cls, model: np.ndarray) -> "Decoder":
        """Return the per-process decoder for ``model``, so that a task's batches share one cache."""
        if cls._latest is None or cls._latest._model is not model:
            cls._latest = cls(model)
        return cls._latest

    def restore(self, texts: Texts) -> Texts:
        """Return the most likely decoding of each text, in lowercase."""
        folded = [fold(text).replace(b"\0", b" ") for text in texts]
        joined = b"\0".join(folded)
        parts = []
        prev_end = 0
        for start, end in _find_obfuscated_spans(joined, self._model):
            decode = self._recall if end - start <= _REMEMBERED_BYTES else self._viterbi
            parts += [joined[prev_end:start], decode(joined[start:end])]
            prev_end = end
        return b"".join([*parts, joined[prev_end:]]).split(b"\0")[: len(texts)]

    def _viterbi(self, span: bytes) -> bytes:
        """Decode the lowest-cost path. States are model contexts; paths are reversed linked lists."""
        costs, observed = self._costs, span.decode()
        among_latin = any(char in string.ascii_lowercase for char in observed)
        best_paths: dict[int, tuple[float, tuple]] = {_WORD_START_CONTEXT: (0.0, ())}
        for prev_char, char in zip(" " + observed, observed):
            arcs = _candidate_arcs(char, char == prev_char, among_latin)
            next_paths = {}
            for context, (cost, path) in best_paths.items():
                for output, symbol, channel_cost in arcs:
                    total_cost, state = cost + channel_cost, context
                    if output:
                        ngram = context << _SYMBOL_BITS | symbol
                        total_cost += costs[ngram]
                        state = (
                            _WORD_START_CONTEXT
                            if symbol == _BOUNDARY
                            else ngram % _N_CONTEXTS
                        )
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (output, path)
            best_paths = next_paths
        final_state = min(
            best_paths,
            key=lambda state: best_paths[state][0]
            + costs[state << _SYMBOL_BITS | _BOUNDARY],
        )
        outputs, path = [], best_paths[final_state][1]
        while path:
            output, path = path
            outputs.append(output)
        return "".join(reversed(outputs)).encode()


@lru_cache(maxsize=4096)
def _candidate_arcs(
    char: str, repeats: bool, among_latin: bool = False
) -> list[tuple[str, int, float]]:
    """Return ``(output, symbol, channel cost)`` for each candidate decoding of a character."""
    candidates = [(char, _WORD_ENDED if char in _SPACERS else 0.0)]
    if among_latin and char in _HOMOGLYPHS:
        candidates = [(char, _MIXED_SCRIPT_COST), (_HOMOGLYPHS[char], _SUBSTITUTED)]
    candidates += [(letter, _SUBSTITUTED) for letter in LOOK_ALIKES.get(char, "")]
    if char in _SPACERS:
        candidates.append(("", _SPACED))
    elif repeats:
        candidates.append(("", _REPEATED))
    return [
        (output, _SYMBOL_TABLE[(output or " ").encode()[0]], cost)
        for output, cost in candidates
    ]


def _find_obfuscated_spans(text: bytes, model: np.ndarray) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` byte offsets of spans that appear to be obfuscated.

    A span is flagged if it has a look-alike next to a letter, a Greek or Cyrillic letter next to a
    Latin one, a tripled letter, multiple doubled letters that are unlikely under the model, or
    three isolated letters in a row.
    """
    padding = 4
    padded = bytes(padding) + text + bytes(padding)
    data = np.frombuffer(padded, np.uint8)
    char_classes = np.frombuffer(padded.translate(_CHAR_CLASS_TABLE), np.uint8)

    def lead(values: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(values, -offset)

    is_letter = char_classes == _LETTER
    is_look_alike = char_classes == _LOOK_ALIKE
    is_look_alike |= (char_classes == _SIGN) & lead(is_letter | is_look_alike, 1)
    is_word_char = is_letter | is_look_alike
    is_doubled = is_letter & (data == lead(data, -1))
    repeats_at_stride_2 = (data == lead(data, 2)) & (data == lead(data, 4))
    is_latin = is_letter & (data < 0x80)
    is_greek_or_cyrillic = (data >= 0xCE) & (data <= 0xD1)
    is_suspicious = (
        is_look_alike & (lead(is_letter, -1) | lead(is_letter, 1))
        | is_greek_or_cyrillic & (lead(is_latin, -1) | lead(is_latin, 2))
        | is_doubled & lead(is_doubled, 1)
        | (data >= 0xC0) & repeats_at_stride_2 & lead(repeats_at_stride_2, 1)
    )
    word_bounds = _run_boundaries(is_word_char)
    # A single doubled letter is normal spelling, even in a word the model has not seen.
    doubled_positions = np.flatnonzero(is_doubled & (data < 0x80))
    in_same_word = (
        np.diff(np.searchsorted(word_bounds, doubled_positions, "right")) == 0
    )
    is_unlikely = _model_costs_at(data, doubled_positions, model) > _SURPRISAL_THRESHOLD
    is_suspicious[
        doubled_positions[1:][in_same_word & (is_unlikely[1:] | is_unlikely[:-1])]
    ] = True
    gaps, consecutive_gap_indices = _find_letter_spacing_gaps(data, word_bounds)
    is_suspicious[gaps[consecutive_gap_indices]] = True
    in_span = is_word_char.copy()
    in_span[gaps] = True
    span_bounds = _run_boundaries(in_span)
    end_indices = distinct(
        np.searchsorted(span_bounds, np.flatnonzero(is_suspicious), "right")
    )
    return list(
        zip(
            (span_bounds[end_indices - 1] - padding).tolist(),
            (span_bounds[end_indices] - padding).tolist(),
        )
    )


def _run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return alternating start and exclusive end indices for the runs of true values."""
    return np.flatnonzero(mask[1:] != mask[:-1]) + 1


def _find_letter_spacing_gaps(
    data: np.ndarray, word_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the separator-only gaps between isolated letters.

    Returns one row of separator positions per gap, and the indices of the rows whose gap is
    immediately followed by another.
    """
    starts, ends = word_bounds[::2], word_bounds[1::2]
    is_single_char = ends - starts == 1 + (data[starts] >= 0xC0)
    left_indices = np.flatnonzero(
        is_single_char[:-1]
        & is_single_char[1:]
        & (starts[1:] - ends[:-1] <= _WIDEST_GAP)
    )
    positions = np.minimum(
        ends[left_indices, None] + np.arange(_WIDEST_GAP),
        starts[left_indices + 1, None] - 1,
    )
    is_separator_gap = np.isin(data[positions], list(_SPACERS.encode())).all(axis=1)
    return positions[is_separator_gap], np.flatnonzero(
        np.diff(left_indices[is_separator_gap]) == 1
    )


def _model_costs_at(
    data: np.ndarray, positions: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the model cost of each byte at ``positions``, given the preceding bytes in its word."""
    lags = np.arange(_ORDER)
    symbols = np.frombuffer(_SYMBOL_TABLE, np.uint8)[
        data[positions[:, None] - lags]
    ].astype(np.intp)
    symbols[np.logical_or.accumulate(symbols == _BOUNDARY, axis=1)] = _BOUNDARY
    return model[(symbols << _SYMBOL_BITS * lags).sum(axis=1)]


def _count_character_ngrams(texts: Texts, table: np.ndarray) -> None:
    joined = b" ".join([b" " * _ORDER, *map(fold, texts), b""])
    symbols = np.frombuffer(
        joined.translate(_SYMBOL_TABLE, _CONTINUATION_BYTES), np.uint8
    )
    ngram_ids = symbols[_ORDER:].astype(np.uint32)
    crossed_boundary = np.zeros(len(ngram_ids), bool)
    for lag in range(1, _ORDER):
        lagged_symbols = symbols[_ORDER - lag : -lag]
        crossed_boundary |= lagged_symbols == _BOUNDARY
        masked_symbols = np.maximum(
            lagged_symbols, crossed_boundary * np.uint8(_BOUNDARY)
        )
        ngram_ids |= masked_symbols.astype(np.uint32) << _SYMBOL_BITS * lag
    empty_word_id = _WORD_START_CONTEXT << _SYMBOL_BITS | _BOUNDARY
    np.add.at(table, ngram_ids.astype(np.intp), 1)
    table[empty_word_id] = 0
