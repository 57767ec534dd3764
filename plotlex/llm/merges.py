"""Vectorized byte-pair encoding (BPE) of words using a pretrained vocabulary's merges."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 0x100 + n for n, byte in enumerate(_UNPRINTABLE_BYTES)}

# Sentinel that pads both ends of a word and is never merged.
_BOUNDARY_ID = 2**31 - 1
_NO_MERGE = 2**32 - 1


class MergeTable:
    """Merge rules from the JSON ``model`` of a byte-level BPE with an end-of-word suffix."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"]
        byte_chars = [chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)]
        self._inner = np.array([vocabulary[char] for char in byte_chars], np.uint32)
        self._final = np.array(
            [vocabulary[char + word_suffix] for char in byte_chars], np.uint32
        )
        merges = [
            [vocabulary[a], vocabulary[b], vocabulary[a + b]]
            for a, b in model["merges"]
        ]
        left, right, self._merged = np.array(merges, np.int64).T.copy()
        self._pairs = pd.Index(left << 32 | right)

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode each word as little-endian uint32 token ids. An empty word yields no ids.

        Words with the same number of symbols are batched as the rows of a matrix. Each iteration
        merges the lowest-ranked pair in every row (leftmost on ties), then batches those rows with
        the words that are one symbol shorter.
        """
        lengths = pc.binary_length(words).to_numpy()
        starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset :]
        data = np.frombuffer(words.buffers()[2], np.uint8)
        max_length = int(lengths.max(initial=0))
        ids = np.full((len(words), max_length), _BOUNDARY_ID, "<u4")
        word_indices = np.empty(0, np.intp)
        symbols, ranks = (
            np.empty((0, max_length + padding), np.uint32) for padding in (2, 1)
        )
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_symbols = self._symbols(
                data[starts[new_indices, None] + np.arange(width)]
            )
            word_indices, symbols = np.concatenate(
                [word_indices, new_indices]
            ), np.vstack([symbols, new_symbols])
            ranks = np.vstack(
                [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )
            positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(ranks)), positions] == _NO_MERGE
            ids[word_indices[done], :width] = symbols.compress(done, axis=0)[:, 1:-1]
            word_indices, *pending = (
                array.compress(~done, 0)
                for array in (word_indices, symbols, ranks, positions)
            )
            symbols, ranks = self._merge(*pending)
        is_token = ids != _BOUNDARY_ID
        offsets = np.r_[0, np.cumsum(is_token.sum(axis=1)) * ids.itemsize].astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[is_token])]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _symbols(self, word_bytes: np.ndarray) -> np.ndarray:
        boundary = np.full((len(word_bytes), 1), _BOUNDARY_ID, np.uint32)
        inner = self._inner[word_bytes[:, :-1]]
        final = self._final[word_bytes[:, -1:]]
        return np.hstack([boundary, inner, final, boundary])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple:
        """Merge each row's pair at ``positions`` and return the updated symbols and ranks."""
        rows = np.arange(len(positions))
        merged_ids = self._merged[ranks[rows, positions]]
        keep_mask = np.ones(symbols.shape, bool)
        keep_mask[rows, positions] = False
        symbols = symbols[keep_mask].reshape(ranks.shape)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), ranks.shape[1] - 1)
        symbols[rows, positions] = merged_ids
        ranks[rows, positions - 1] = self._ranks(
            symbols[rows, positions - 1], merged_ids
        )
        ranks[rows, positions] = self._ranks(merged_ids, symbols[rows, positions + 1])
        return symbols, ranks
