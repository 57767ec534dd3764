"""Exact token counts, with large documents encoded in overlapping chunks.

A tokenizer needs on the order of a hundred times a text's size in memory, so large texts are
encoded one chunk at a time. Tokens near a chunk edge may be wrong, but adjacent chunks
resynchronise within their overlap and are spliced there.

Texts large enough to cause a straggler task have their chunks distributed across the cluster. Each
chunk emits the word boundaries in its overlaps, and an aggregation finds the boundaries that
adjacent chunks share.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.llm.batches import (
    Texts,
    add_columns,
    rows_to_columns,
    flat_map_texts,
    text_bytes,
)
from plotlex.llm.encoders import (
    ID_BYTES,
    EncodedText,
    Encoder,
    ids_to_bytes,
    load_encoder,
)
from plotlex.operators.skew import broadcast_or_salted_join, join_stored
from plotlex.sources.scratch import Stored, read_union, materialize_result

# The overlap grows by this factor when two chunks have no common boundary in it.
_OVERLAP_GROWTH_FACTOR = 4


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    task_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the size of each full text in UTF-8 bytes and in tokens.

    ``vocabulary`` is a ``.json`` or ``.model`` file. Texts longer than ``chunk_chars`` are encoded
    by :func:`encode_in_chunks`, and those larger than ``task_bytes`` are deduplicated and encoded
    across multiple tasks. These size settings do not affect the counts. Both counts are 0 for a
    null or empty text. Every row gets its own counts, regardless of id. Other columns are
    preserved, and empty input yields empty output.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")

    def count_batch(texts: Texts) -> tuple[list[int], list[int]]:
        encoder = load_encoder(vocabulary)

        def count_text_tokens(text: bytes, ids: bytes) -> int:
            if len(text) <= chunk_chars:
                return len(ids) // ID_BYTES
            decoded = text.decode(errors="replace")
            return sum(
                map(len, encode_in_chunks(encoder, decoded, chunk_chars, overlap_chars))
            )

        short_text_ids = encoder.ids(
            [text if len(text) <= chunk_chars else b"" for text in texts]
        )
        return list(map(len, texts)), list(
            map(count_text_tokens, texts, short_text_ids)
        )

    size = F.length(text_bytes()).cast("bigint")
    key = F.sha2(text_bytes(), 256).alias("key")
    small_docs = add_columns(
        docs.filter(size <= task_bytes), count_batch, "n_bytes bigint, n_tokens bigint"
    )
    large_docs = docs.drop("n_bytes", "n_tokens").filter(size > task_bytes)
    if large_docs.isEmpty():
        return small_docs
    chunking = _Chunking(vocabulary, chunk_chars, overlap_chars)
    counts = materialize_result(
        _count_tokens_distributed, large_docs.select(key, "text"), chunking
    )
    keyed_rows = large_docs.select(
        key, size.alias("n_bytes"), F.struct("*").alias("row")
    )
    # Only duplicate texts can skew the join key, and adaptive query execution handles that skew.
    joined = broadcast_or_salted_join(
        keyed_rows, counts.rows, "key", at_most=counts.count, spread_by="key", hot=()
    )
    return small_docs.union(joined.select("row.*", "n_bytes", "n_tokens"))


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield lists of token ids that concatenate to the encoding of the full text.

    If two chunks share no stable boundary, the overlap is widened fourfold. In the worst case the
    right chunk covers the left one entirely, so even one very long word is encoded exactly.
    """

    def encode(start: int, stop: int) -> _Chunk:
        return _Chunk(
            start, min(stop, len(text)), encoder.with_offsets(text[start:stop])
        )

    left, next_token = encode(0, chunk_chars), 0
    while left.stop < len(text):
        # Double the chunk size inside a very long word to avoid re-encoding it at every stride.
        stop, overlap = left.stop + max(chunk_chars, left.open_chars()), overlap_chars
        while (
            right := encode(max(left.start, left.stop - overlap), stop)
        ).start > left.start:
            if boundary := _find_common_boundary(
                left, right, next_token, encoder.longest_special
            ):
                yield left.encoded.ids[next_token : boundary[0]]
                next_token = boundary[1]
                break
            overlap *= _OVERLAP_GROWTH_FACTOR
        left = right
    yield left.encoded.ids[next_token:]


def _count_tokens_distributed(texts: DataFrame, chunking: "_Chunking") -> DataFrame:
    """Return ``(key, n_tokens)`` for each distinct text.

    Texts that fail to splice are retried with a wider overlap, in the worst case as a single chunk.
    """
    unique_texts = Stored(texts.dropDuplicates(["key"]))
    pending = unique_texts.rows
    n_pending = unique_texts.count
    results = []
    while n_pending:
        results.append(Stored(chunking.counts(pending)))
        pending = join_stored(pending, results[-1], "key", "left_anti", spread_by="key")
        n_pending -= results[-1].count
        chunking = chunking.widened()
    return read_union(results)


@dataclass(frozen=True)
class _Chunking:
    """Splits texts into chunks that start every ``stride`` characters and overlap by ``overlap``.

    Only the last chunk of a text is shorter. Seam ``n`` is the junction between chunks ``n - 1``
    and ``n``, and the end of the text counts as the final seam.
    """

    vocabulary: str
    stride: int
    overlap: int

    def widened(self) -> "_Chunking":
        overlap = _OVERLAP_GROWTH_FACTOR * self.overlap
        return _Chunking(self.vocabulary, max(self.stride, overlap), overlap)

    def counts(self, texts: DataFrame) -> DataFrame:
        """Return ``(key, n_tokens)`` for the texts whose chunks share a boundary at every seam.

        Each chunk contributes the tokens between its two splice points, so each seam adds the
        boundary's token index in the left chunk minus its index in the right chunk.
        """
        chunks = flat_map_texts(
            texts, self._cut, "number bigint, n_chunks bigint, text string", ["key"]
        )
        repartitioned = chunks.repartition(
            settings.get_shuffle_partitions(texts.sparkSession), "key", "number"
        )
        schema = "end bigint, evidence binary, tokens bigint"
        boundaries = flat_map_texts(
            repartitioned, self._boundaries, schema, ["key", "number", "n_chunks"]
        )
        return (
            boundaries.withColumn("seam", F.col("number") + F.col("end"))
            .groupBy("key", "n_chunks", "seam", "evidence")
            .agg(F.count("*").alias("n_sides"), F.sum("tokens").alias("tokens"))
            .filter("n_sides = 2")
            .groupBy("key", "n_chunks", "seam")
            .agg(F.min_by("tokens", "evidence").alias("tokens"))
            .groupBy("key", "n_chunks")
            .agg(F.count("*").alias("n_seams"), F.sum("tokens").alias("n_tokens"))
            .filter("n_seams = n_chunks")
            .select("key", "n_tokens")
        )

    def _cut(self, texts: Texts) -> list:
        rows = []
        for row_index, text in enumerate(texts):
            decoded = text.decode(errors="replace")
            starts = range(0, max(len(decoded) - self.overlap, 0) + 1, self.stride)
            for chunk_index, start in enumerate(starts):
                chunk = decoded[start : start + self.stride + self.overlap]
                rows.append((row_index, chunk_index, len(starts), chunk))
        return rows_to_columns(rows, 4)

    def _boundaries(self, chunks: Texts) -> list:
        """Return ``(chunk, end, evidence, signed token index)`` for each candidate boundary.

        ``end`` is 0 for a chunk's head and 1 for its tail, and ``evidence`` is the boundary's
        signature. Offsets are relative to the start of the overlap; see
        :func:`_find_common_boundary` for the margin excluded at each edge.
        """
        encoder, rows = load_encoder(self.vocabulary), []
        search_range = (
            encoder.longest_special + 1,
            self.overlap - encoder.longest_special,
        )
        for row_index, chunk in enumerate(map(bytes.decode, chunks)):
            encoded = encoder.with_offsets(chunk)
            head = _Chunk(0, len(chunk), encoded).boundaries(*search_range)
            rows += [
                (row_index, 0, ids_to_bytes(signature), -index)
                for signature, index in head.items()
            ]
            if len(chunk) < self.stride + self.overlap:
                rows += [(row_index, 1, b"", len(encoded.ids)), (row_index, 1, b"", 0)]
            else:
                tail = _Chunk(-self.stride, self.overlap, encoded).boundaries(
                    *search_range
                )
                rows += [
                    (row_index, 1, ids_to_bytes(signature), index)
                    for signature, index in tail.items()
                ]
        return rows_to_columns(rows, 4)


@dataclass(frozen=True)
class _Chunk:
    start: int
    stop: int
    encoded: EncodedText

    def open_chars(self) -> int:
        """Return the length of the last word, which may be truncated by the end of the chunk."""
        return self.stop - self.start - int(self.encoded.word_offsets.max(initial=0))

    def boundaries(self, low: int, high: int) -> dict[tuple, int]:
        """Return the token index of each boundary between two complete words in the offset range.

        Each key is the boundary's signature: the offsets and token ids of both words.
        """
        offsets = self.encoded.word_offsets + self.start
        token_starts = self.encoded.word_tokens
        first, last = np.searchsorted(offsets, [low, high])
        ids = self.encoded.ids
        return {
            (
                *offsets[n - 1 : n + 2].tolist(),
                *ids[token_starts[n - 1] : token_starts[n + 1]],
            ): int(token_starts[n])
            for n in range(first + 1, last - 1)
        }


def _find_common_boundary(
    left: _Chunk, right: _Chunk, min_index: int, margin: int
) -> tuple[int, int] | None:
    """Return the token indexes, in both chunks, of a boundary at which they can be spliced.

    Tokens never cross a word boundary, and words are split from left to right. The left chunk is
    therefore correct up to any boundary followed by a complete word, and the right chunk is correct
    from any true boundary onwards. Boundaries within ``margin`` characters of a chunk edge are
    ignored, because a special token may have been split there.
    """
    low = right.start + margin + 1
    high = left.stop - margin
    right_boundaries = right.boundaries(low, high)
    for signature, index in left.boundaries(low, high).items():
        if index >= min_index and signature in right_boundaries:
            return index, right_boundaries[signature]
    return None
