"""Pack documents into fixed-size sequences using best-two-fit (Friesen and Langston, 1991).

The bin-packing heuristic depends only on chunk lengths, of which there are at most ``capacity``
distinct values. It therefore runs on a length histogram and yields packing patterns, each with the
number of sequences that use it. Spark then ranks the chunks within each length, and a chunk's rank
determines its sequence and offset. The result matches a single run over the whole corpus, but no
step holds more than the histogram or one salted partition of a length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotlex import settings
from plotlex.llm.batches import Texts, rows_to_columns, flat_map_texts
from plotlex.llm.encoders import ID_BYTES, ids_to_bytes, load_encoder
from plotlex.sources.scratch import Stored

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into chunks.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents longer than ``capacity`` are
    split, and only the last chunk may be shorter than that. ``ids`` are little-endian uint32 values.
    A null or empty text yields only ``end_id``. Rows with a null or duplicate id are processed like
    any other document.
    """

    def tokenize_and_chunk(texts: Texts) -> list:
        encoder = load_encoder(vocabulary)
        end_bytes = ids_to_bytes([end_id])
        rows = []
        for row, text_ids in enumerate(encoder.ids(texts)):
            ids = text_ids + end_bytes
            for chunk_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                rows.append((row, chunk_index, start, len(chunk) // ID_BYTES, chunk))
        return rows_to_columns(rows, 5)

    return flat_map_texts(
        docs,
        tokenize_and_chunk,
        "piece int, start bigint, length bigint, ids binary",
        ["doc_id"],
    )


def pack(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, and each one's chunks are contiguous from offset 0. Chunks of
    equal length are placed in a deterministic order, so reruns and task retries give the same
    result. Other columns are preserved, and empty input produces empty output. Raises
    ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    spark = chunks_df.sparkSession
    input_df = chunks_df.drop("sequence_id", "offset")
    stored_df = Stored(
        input_df.select(F.col("length").cast("bigint"), F.struct("*").alias("row"))
    ).rows
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in stored_df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    # Each pattern nearly exhausts one length, so the size of this table depends only on capacity.
    slot_columns = [
        np.array(column, np.int64)
        for column in rows_to_columns(list(_assign_slots(histogram)), 6)
    ]
    slots_df = spark.createDataFrame(pa.table(slot_columns, names=_SLOT_COLUMNS))
    n_salts = int(histogram.max()) // settings.HOT_KEY_ROWS.get(spark) + 1
    rank_in_slot = F.col("rank") - F.col("first_rank")
    offset = F.col("first_offset") + rank_in_slot % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        _rank_within_length(stored_df, max(n_salts, 32))
        .join(F.broadcast(slots_df), "length")
        .filter((rank_in_slot >= 0) & (rank_in_slot < F.col("n_pieces")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            offset.alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, ids, offsets, doc_ids)`` training rows."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield ``(lengths in a bin, bin count)`` given ``histogram[length]`` items of each length.

    The bin capacity is the histogram's last index. Each bin is filled greedily with the largest
    items that fit. Its smallest item is then swapped for two unpacked items if they fill it further.
    """
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    while remaining.any():
        greedy_pattern, free_space = _fill_bin_greedily(remaining, capacity)
        pattern = greedy_pattern
        if free_space and greedy_pattern.total() > 1:
            unpacked = remaining.copy()
            smallest = min(greedy_pattern)
            unpacked[list(greedy_pattern)] -= list(greedy_pattern.values())
            pair = _find_best_fit_pair(unpacked, smallest + free_space)
            if sum(pair) > smallest:
                pattern = greedy_pattern - Counter([smallest]) + Counter(pair)
        # The same pattern repeats as long as every item used to derive it is still available.
        required = greedy_pattern | pattern
        n_bins = min(
            int(remaining[size] - required[size]) // n + 1
            for size, n in pattern.items()
        )
        for size, n in pattern.items():
            remaining[size] -= n * n_bins
        yield pattern, n_bins


def _fill_bin_greedily(remaining: np.ndarray, capacity: int) -> tuple[Counter, int]:
    """Fill one bin with the largest items that fit, returning them and the free space left."""
    pattern = Counter()
    free_space = capacity
    sizes = np.flatnonzero(remaining)
    while len(sizes := sizes[: np.searchsorted(sizes, free_space, "right")]):
        size, sizes = int(sizes[-1]), sizes[:-1]
        pattern[size] = min(int(remaining[size]), free_space // size)
        free_space -= size * pattern[size]
    return pattern, free_space


def _find_best_fit_pair(unpacked: np.ndarray, max_sum: int) -> tuple[int, ...]:
    """Return the two items with the largest sum up to ``max_sum``, the most balanced on ties."""
    sizes = np.flatnonzero(unpacked[:max_sum])
    small = sizes[sizes <= max_sum // 2]
    large = sizes[np.searchsorted(sizes, max_sum - small, "right") - 1]
    sums = np.where((small < large) | (unpacked[small] > 1), small + large, 0)
    if not sums.any():
        return ()
    best_index = np.flatnonzero(sums == sums.max())[-1]
    return int(small[best_index]), int(large[best_index])


def _assign_slots(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row per pattern and length, mapping chunk ranks to sequences."""
    assigned_counts, n_sequences = Counter(), 0
    for pattern, n_bins in best_two_fit(histogram):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[length], n * n_bins, n, n_sequences, offset
            assigned_counts[length] += n * n_bins
            offset += n * length
        n_sequences += n_bins


def _rank_within_length(chunks_df: DataFrame, n_salts: int) -> DataFrame:
    """Rank the chunks of each length from 0, salting the window since one length may dominate."""
    key_columns = ["row.doc_id", "row.piece"]
    salted_df = chunks_df.withColumn(
        "slice", F.pmod(F.xxhash64(*key_columns), F.lit(n_salts))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    counts_df = salted_df.groupBy("length", "slice").count()
    rank_offsets_df = counts_df.select(
        "length", "slice", (running_total - F.col("count")).alias("before")
    )
    salted_window = Window.partitionBy("length", "slice").orderBy(*key_columns)
    numbered_df = salted_df.withColumn("number", F.row_number().over(salted_window))
    return numbered_df.join(rank_offsets_df, ["length", "slice"]).select(
        "length", "row", (F.col("before") + F.col("number") - 1).alias("rank")
    )
