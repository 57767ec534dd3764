"""Test decontamination against full Smith-Waterman alignment of every item-document pair."""

import random

import numpy as np
import pytest

from plotlex.llm.alignment import align
from plotlex.llm.decontamination import drop_contaminated, find_leaks
from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, apply_random_edits, prose

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(a, b) -> int:
    prev_row, best_score = [0] * (len(b) + 1), 0
    for x in a:
        row = [0]
        for y, diagonal, upper in zip(b, prev_row, prev_row[1:]):
            row.append(max(0, diagonal + (2 if x == y else -1), upper - 1, row[-1] - 1))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item, passage = (rng.integers(4, size=rng.integers(n)) for n in (12, 40))
        score, start, end = align(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


@pytest.mark.parametrize("shard_words", [100, 1_000_000])
def test_seeding_finds_all_alignments_of_edited_items(frame, shard_words):
    rng = random.Random(2)
    template = "which of the following is true about"
    items = [f"{template} {prose(rng, rng.randint(15, 30))}" for _ in range(12)]
    leaks = [
        apply_random_edits(rng, rng.choice(items), rng.randrange(14)) for _ in range(70)
    ]
    texts = [
        f"{prose(rng, 15)} {leak} {prose(rng, 15)}"
        for leak in [*leaks, *[template] * 20]
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item.split(), text.split()))
        >= min(len(item.split()), 32)
    ]
    leaks_df = find_leaks(
        frame(enumerate(texts), DOCS_SCHEMA),
        frame(enumerate(items), ITEMS_SCHEMA),
        0.5,
        shard_words,
    )
    assert (
        collect_sorted_rows(leaks_df.select("doc_id", "item_id", "score")) == expected
    )
    assert 40 < len(expected) < 70


def test_handles_edge_case_rows_long_items_and_skewed_matches(cluttered, large_scale):
    rng = random.Random(3)
    common_item = prose(rng, 20)
    rare_item = "Él dijo: “ça va” – the cat’s 9 lives"
    long_item = prose(rng, 1_000)
    items = [
        (1, common_item),
        (9, common_item.upper()),
        (None, rare_item),
        (3, long_item),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    partial_matches = " ".join(common_item.split()[:7]), " ".join(
        common_item.split()[7:14]
    )
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *partial_matches]),
        (None, "no id"),
        (100, "same id, other text"),
    ]
    contaminated_rows = [
        *[(100, common_item)] * 3,
        (None, 'ÉL DIJO "ÇA VA" - the cat\'s 9 lives'),
        (101, f"{prose(rng, 100_000)} {' '.join(long_item.split()[430:600])}"),
        (102, " ".join(long_item.split()[700:720])),
        *[(doc_id, common_item) for doc_id in range(200, 400)],
    ]
    docs_df = cluttered(clean_rows + contaminated_rows, DOCS_SCHEMA, large_scale)
    benchmark_df = cluttered(items, ITEMS_SCHEMA, large_scale)
    assert collect_sorted_rows(find_leaks(docs_df, benchmark_df)) == [
        (None, None, 1.0, 18, 0, 9),
        (100, 1, 1.0, 40, 0, 20),
        (101, 3, 1.0, 200, 100_020, 100_120),
        (102, 3, 0.2, 40, 0, 20),
        *[(doc_id, 1, 1.0, 40, 0, 20) for doc_id in range(200, 400)],
    ]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(decontaminated_df) == collect_sorted_rows(
        cluttered(clean_rows, DOCS_SCHEMA)
    )


def test_empty_benchmark_keeps_all_documents(frame):
    decontaminated_df = drop_contaminated(
        frame([(1, "a b c")], DOCS_SCHEMA), frame([], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(decontaminated_df) == [(1, "a b c")]
