"""Test line deduplication against exact line counts, including after inserts and deletes."""

import random
from collections import Counter

import numpy as np
import pytest

from plotlex.llm import queries
from plotlex.llm.cuckoo import CuckooFilter
from plotlex.llm.line_dedup import LineIndex, _line_keys, drop_common_lines
from tests.compare import assert_matches_sql, collect_rows, collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS

RESULT_COLUMNS = ["doc_id", "kept_text", "n_lines", "n_dropped"]


def reference_line_dedup(rows, indexed_rows, min_docs: int) -> Counter:
    def normalize_line(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_counts = Counter(
        key
        for _, text in indexed_rows
        for key in set(map(normalize_line, (text or "").split("\n")))
        if key
    )
    cleaned_rows = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if doc_counts[normalize_line(line)] < min_docs
        ]
        cleaned_rows[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return cleaned_rows


def test_cuckoo_filter_removes_only_deleted_keys():
    keys = np.random.default_rng(1).integers(2**64, size=106_000, dtype=np.uint64)
    cuckoo_filter = CuckooFilter.holding(keys[:3_000].tolist())
    assert all(map(cuckoo_filter.insert, keys[3_000:6_000].tolist()))
    for key in keys[:2_000].tolist():
        cuckoo_filter.delete(key)
    hits = CuckooFilter(cuckoo_filter.to_bytes()).may_hold(keys)
    assert (
        hits[2_000:6_000].all() and hits[:2_000].sum() < 5 and hits[6_000:].sum() < 30
    )


def test_cuckoo_filter_insert_fails_when_full():
    keys = np.random.default_rng(2).integers(2**64, size=50, dtype=np.uint64).tolist()
    assert not all(map(CuckooFilter.holding(keys[:2]).insert, keys[2:]))


def test_edge_case_rows_match_reference(cluttered, large_scale):
    boilerplate_texts = [
        "Menu\n\nown\r\nÉ",
        " \tMENU\v\n\né\nmenu",
        "\nmenu\f\nÉ\n",
        "menu",
        "twice\ntwice\ntwice",
    ]
    long_text = "\n".join(f"line {n}" if n % 2 else "Menu" for n in range(60_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boilerplate_texts, long_text]),
        (None, "menu\nx"),
        (None, None),
        *[(4, "one")] * 2,
    ]
    cleaned_df = drop_common_lines(
        cluttered(rows, DOCS_SCHEMA, large_scale), min_docs=3
    )
    assert Counter(
        collect_rows(cleaned_df.select(RESULT_COLUMNS))
    ) == reference_line_dedup(rows, rows, 3)
    assert {"row", "identity"} < set(cleaned_df.columns)

    docs_df = cluttered(rows, DOCS_SCHEMA, large_scale)
    joined_df = (
        LineIndex.empty(large_scale, min_docs=3)
        .insert(docs_df)
        .apply(docs_df, filter_bytes=0)
    )
    assert Counter(collect_rows(joined_df)) == Counter(collect_rows(cleaned_df))


@pytest.mark.parametrize(
    ("session", "joins"), [("spark", False), ("large_scale", True)]
)
def test_false_positives_are_kept_and_join_is_skipped_when_few(
    request, frame, session, joins
):
    session = request.getfixturevalue(session)
    common_lines = [f"menu {n}" for n in range(500)]
    rows = [
        (n, "\n".join(common_lines + [f"own {n} {k}" for k in range(60_000)]))
        for n in range(3)
    ]
    docs_df = frame(rows, DOCS_SCHEMA, session)
    index = LineIndex.empty(session, min_docs=3, n_shards=1).insert(docs_df)
    keys = _line_keys([text.encode() for _, text in rows])[-1].view(np.uint64)
    assert CuckooFilter(index.filters.first().buckets).may_hold(keys).sum() > 3 * len(
        common_lines
    )

    cleaned_df = index.apply(docs_df).select(RESULT_COLUMNS)
    assert Counter(collect_rows(cleaned_df)) == reference_line_dedup(rows, rows, 3)
    assert bool(cleaned_df.inputFiles()) == joins


def test_delete_reverts_insert(spark, frame, tmp_path):
    rng = random.Random(3)
    rows = [
        (n, "\n".join(f"line {rng.randrange(150)}" for _ in range(6)))
        for n in range(120)
    ]
    docs_df = frame(rows, DOCS_SCHEMA)
    first_batch_df = frame(rows[:20], DOCS_SCHEMA)
    second_batch_df = frame(rows[20:], DOCS_SCHEMA)

    def assert_matches_reference(index: LineIndex, indexed_rows, **options) -> None:
        cleaned_df = index.apply(docs_df, **options).select(RESULT_COLUMNS)
        assert Counter(collect_rows(cleaned_df)) == reference_line_dedup(
            rows, indexed_rows, 3
        )

    initial_index = LineIndex.empty(spark, min_docs=3, n_shards=4).insert(
        first_batch_df
    )
    initial_index.insert(second_batch_df).save(str(tmp_path))
    full_index = LineIndex.load(spark, str(tmp_path))
    assert_matches_reference(full_index, rows)
    assert_matches_reference(full_index, rows, filter_bytes=300)
    assert_matches_reference(full_index.delete(first_batch_df), rows[20:])

    reverted_index = full_index.delete(second_batch_df)
    assert_matches_reference(reverted_index, rows[:20])
    assert collect_sorted_rows(reverted_index.counts) == collect_sorted_rows(
        initial_index.counts
    )
    fingerprint_counts = [
        np.count_nonzero(np.frombuffer(row.buckets, "<u2"))
        for row in reverted_index.filters.collect()
    ]
    assert sum(fingerprint_counts) == initial_index.counts.filter("n_docs >= 3").count()
    with pytest.raises(ValueError, match="deleted more often"):
        reverted_index.delete(second_batch_df)


def test_incremental_update_writes_only_affected_line_counts(frame, large_scale):
    rows = [(n, f"own {n}\nmenu\n{'rare' * (n < 2)}") for n in range(200)]
    new_rows = [(200, "rare\nnew")]
    docs_df = frame(rows, DOCS_SCHEMA, large_scale)
    new_docs_df = frame(new_rows, DOCS_SCHEMA, large_scale)
    index = LineIndex.empty(large_scale, min_docs=3, n_shards=4).insert(docs_df)
    updated_index = index.insert(new_docs_df)

    new_files = set(updated_index.ledger.inputFiles()) - set(index.ledger.inputFiles())
    assert large_scale.read.parquet(*new_files).count() == 2
    for current_index, indexed_rows in [
        (updated_index, rows + new_rows),
        (updated_index.delete(new_docs_df), rows),
    ]:
        cleaned_df = current_index.apply(docs_df).select(RESULT_COLUMNS)
        assert Counter(collect_rows(cleaned_df)) == reference_line_dedup(
            rows, indexed_rows, 3
        )


def test_sample_documents_match_reference_sql(spark, sample):
    assert_matches_sql(
        queries.common_lines(spark, sample.folder),
        queries.COMMON_LINES_SQL,
        sample.folder,
    )
