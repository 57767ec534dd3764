"""A common interface for pretrained tokenizers, loaded once per Python worker.

The vocabulary file must exist at the same path on every executor. No BOS, EOS or other special
tokens are added, and no truncation or padding is applied. Special token strings within a text
follow the default behavior of the underlying tokenizer library.
"""

import json
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plotlex.llm.merges import MergeTable
from plotlex.llm.worker_memory import resident

ID_BYTES = 4

# Pipeline config of lowercasing BPE tokenizers that use an end-of-word suffix and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_MODEL = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "end_of_word_suffix": "</w>",
    "ignore_merges": False,
}

# Latin-1 letters and trailing punctuation, which the pipeline above only lowercases and splits.
_PLAIN_LETTERS = "".join(
    re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1"))
)
_CLOSING_SIGNS = ".,;:!?"

# Words up to this length use vectorized BPE if they contain only _PLAIN_LETTERS. Other short words
# go through an LRU cache with _REMEMBERED_WORDS entries.
_SHORT_WORD = 24
_REMEMBERED_WORDS = 50_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_to_bytes(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass(frozen=True)
class EncodedText:
    """A text's token ids, plus the index and character offset of each word's first token.

    A word is a span that the tokenizer encodes independently: no token crosses its boundaries.
    """

    ids: list[int]
    word_tokens: np.ndarray
    word_offsets: np.ndarray


class JsonEncoder:
    """Encoder for a ``.json`` vocabulary from the ``tokenizers`` library."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_special = max(map(len, special_tokens), default=0)
        model_config = _steps(self._tokenizer.model)
        supports_word_encoding = (
            _WORD_MODEL.items() <= model_config.items()
            and _steps(self._tokenizer.normalizer).get("normalizers")
            == _WORD_NORMALIZERS
            and _steps(self._tokenizer.pre_tokenizer).get("pretokenizers")
            == _WORD_SPLITTERS
            and all(re.fullmatch(r"<\S+>", token) for token in special_tokens)
        )
        self._words = (
            _WordEncoder(self._tokenizer, model_config)
            if supports_word_encoding
            else None
        )

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each full text, packed as in :func:`ids_to_bytes`."""
        decoded = [text.decode(errors="replace") for text in texts]
        if self._words is not None:
            return self._words.ids(decoded)
        return [_encode_with_tokenizer(self._tokenizer, text) for text in decoded]

    def with_offsets(self, text: str) -> EncodedText:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_starts = np.flatnonzero(
            np.diff(np.array(encoding.word_ids, np.int64), prepend=-1)
        )
        offsets = np.array([start for start, _ in encoding.offsets], np.int64)
        return EncodedText(encoding.ids, word_starts, offsets[word_starts])


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` ``.model`` vocabulary whose pieces do not span words."""

    def __init__(self, path: str):
        self._processor = SentencePieceProcessor(model_file=path)
        pieces = [
            self._processor.id_to_piece(piece_id)
            for piece_id in range(self._processor.vocab_size())
        ]
        self.longest_special = max(map(len, pieces))
        self._opens = np.array([piece.startswith("▁") for piece in pieces])
        self._is_blank = np.array([not piece.strip("▁") for piece in pieces])

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each full text, packed as in :func:`ids_to_bytes`."""
        return [
            ids_to_bytes(self._processor.encode(text.decode(errors="replace")))
            for text in texts
        ]

    def with_offsets(self, text: str) -> EncodedText:
        encoding = self._processor.encode(text, out_type="offset_mapping")
        ids = encoding["ids"]
        word_starts = (
            np.flatnonzero(self._opens[ids[1:]] & ~self._is_blank[ids[:-1]]) + 1
        )
        offsets = np.array([start for start, _ in encoding["offsets"]], np.int64)
        return EncodedText(ids, word_starts, offsets[word_starts])


Encoder = JsonEncoder | SentencePieceEncoder


@resident
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a vocabulary file, selected by file extension."""
    return SentencePieceEncoder(path) if path.endswith(".model") else JsonEncoder(path)


def _steps(component) -> dict:
    return {} if component is None else json.loads(component.__getstate__())


class _WordEncoder:
    """Splits texts on ASCII whitespace and encodes each distinct segment once per batch.

    The result is exact for tokenizers that never look across segment boundaries. Short words of
    Latin-1 letters use vectorized BPE. Their trailing punctuation and all other segments fall back
    to the tokenizer library.
    """

    def __init__(self, tokenizer: Tokenizer, model_config: dict):
        self._merges = MergeTable(model_config)
        self._encode = partial(_encode_with_tokenizer, tokenizer)
        self._recall = lru_cache(maxsize=_REMEMBERED_WORDS)(self._encode)

    def ids(self, texts: list[str]) -> list[bytes]:
        segments = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        ids = _map_distinct(self._of_runs, segments.values)
        return pc.binary_join(
            pa.ListArray.from_arrays(segments.offsets, ids), b""
        ).to_pylist()

    def _of_runs(self, segments: pa.Array) -> pa.Array:
        words = pc.ascii_rtrim(segments, _CLOSING_SIGNS)
        suffixes = pc.utf8_ltrim(segments, _PLAIN_LETTERS)
        segment_len, word_len, suffix_len = (
            pc.binary_length(x).to_numpy() for x in (segments, words, suffixes)
        )
        use_fast_path = (word_len + suffix_len == segment_len) & (
            word_len <= _SHORT_WORD
        )
        word_token_ids = _map_distinct(
            self._merges.encode, pc.utf8_lower(pc.if_else(use_fast_path, words, ""))
        )
        fallback_token_ids = _map_distinct(
            self._by_library, pc.if_else(use_fast_path, suffixes, segments)
        )
        return pc.binary_join_element_wise(word_token_ids, fallback_token_ids, b"")

    def _by_library(self, segments: pa.Array) -> pa.Array:
        def encode_segment(segment: str) -> bytes:
            return (
                self._recall(segment)
                if len(segment) <= _SHORT_WORD
                else self._encode(segment)
            )

        return pa.array(list(map(encode_segment, segments.to_pylist())), pa.binary())


def _map_distinct(
    compute: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    dict_encoded = values.dictionary_encode()
    return compute(dict_encoded.dictionary).take(dict_encoded.indices)


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> bytes:
    return ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
