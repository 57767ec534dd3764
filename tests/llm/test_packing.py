"""Test sequence packing against an item-by-item best-two-fit reference and with round trips."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest

from plotlex.llm import queries
from plotlex.llm.encoders import ids_to_bytes
from plotlex.llm.packing import best_two_fit, chunk_documents, pack, assemble_sequences
from tests.compare import read_table_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose


def pack_item_by_item(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            remaining.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        bins.append(sorted(current_bin))
    return bins


def pack_by_pattern(lengths: list[int], capacity: int) -> list[list[int]]:
    patterns = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def validate_and_get_bins(rows, capacity: int) -> list[list[int]]:
    chunks_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        chunks_by_sequence[row.sequence_id].append(row)
    for chunks in chunks_by_sequence.values():
        *starts, end = accumulate([0, *(chunk.length for chunk in chunks)])
        assert [chunk.offset for chunk in chunks] == starts and end <= capacity
    return [
        sorted(chunk.length for chunk in chunks)
        for chunks in chunks_by_sequence.values()
    ]


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_by_pattern([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_pattern_packing_matches_item_by_item_reference():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        lengths = rng.choices(sizes, k=rng.randint(1, 50))
        assert pack_by_pattern(lengths, capacity) == pack_item_by_item(
            lengths, capacity
        )


def test_edge_case_documents_round_trip(
    cluttered, large_scale, word_vocabulary, library_ids
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(rng, 1_500),
        *["the same"] * 40,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (4, "one"),
        (4, "two words"),
    ]
    chunks_df = chunk_documents(
        cluttered(rows, DOCS_SCHEMA, large_scale), word_vocabulary, 64, end_id=0
    )
    packed_df = pack(
        chunks_df.selectExpr("*", "'x' AS offset", "1 AS rank", "2 AS row"), 64
    )
    packed_rows = packed_df.collect()
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    assert validate_and_get_bins(packed_rows, 64) == pack_item_by_item(
        [row.length for row in packed_rows], 64
    )
    assert {(row.rank, row.row) for row in packed_rows} == {(1, 2)}
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            ids_by_sequence[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, start // 64, start, ids_to_bytes(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, library_ids(text) + [0]) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )


def test_rejects_oversized_and_null_length_chunks(frame):
    chunks_df = frame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(chunks_df, 8)


def test_sample_documents_pack_with_minimal_padding(spark, sample, library_ids):
    rows = queries.packed_pieces(spark, sample.folder).collect()
    ids_by_doc = {
        row[0]: library_ids(row[1]) + [0]
        for row in read_table_rows(sample.folder, "documents")
    }
    assert sorted((row.doc_id, row.start, row.ids_crc32) for row in rows) == sorted(
        (doc_id, start, zlib.crc32(ids_to_bytes(token_ids[start : start + 2048])))
        for doc_id, token_ids in ids_by_doc.items()
        for start in range(0, len(token_ids), 2048)
    )
    assert (
        len(validate_and_get_bins(rows, 2048))
        <= 1.005 * sum(map(len, ids_by_doc.values())) / 2048
    )
