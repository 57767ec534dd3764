"""Test near-duplicate text detection against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from plotlex.llm import minhash, near_duplicates, queries
from plotlex.llm.near_duplicates import near_duplicate_groups
from tests.compare import collect_rows, read_table_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORDS,
    apply_random_edits,
    prose,
    reference_connected_components,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(rows) -> Counter:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, {hash(shingle) for shingle in shingle_set})
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    labels = reference_connected_components([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (n, len(shingle_set), labels[n], labels[n] == n)
        for n, shingle_set in doc_shingles
    )


def make_adversarial_corpus() -> list[tuple]:
    """Build a corpus of hard cases for near-duplicate detection.

    Includes pairs exactly at the similarity threshold, transitive chains, a loosely connected
    cluster, and texts whose shared boilerplate brings them close to the threshold.
    """
    rng = random.Random(1)
    unique_words = sorted(set(WORDS))
    base_text = prose(rng, 120)
    boilerplate = prose(rng, 100)
    long_text = prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["ONE", "É a", "é a", "a b c d", "a\tb\n\nc  D", "a b c d e"],
        *(" ".join(unique_words[:n]) for n in (34, 44)),
        *(" ".join(unique_words[100:n]) for n in (134, 145)),
        *(" ".join(unique_words[start : start + 80]) for start in range(200, 400, 10)),
        *(apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(150)),
        *(f"{boilerplate} {prose(rng, rng.randint(12, 40))}" for _ in range(80)),
        *[prose(rng, 30)] * 100,
        *(long_text, apply_random_edits(rng, long_text, 300), prose(rng, 50)),
    ]
    rows = list(zip(rng.sample(range(-500, 2**40, 2**30), len(texts)), texts))
    return [
        *rows,
        rows[-1],
        (None, base_text),
        (None, base_text),
        (rows[-1][0], texts[-4]),
    ]


def test_adversarial_corpus_matches_brute_force_with_small_tiles(
    cluttered, large_scale, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 2_000)
    rows = make_adversarial_corpus()
    groups_df = near_duplicate_groups(cluttered(rows, DOCS_SCHEMA, large_scale))
    assert Counter(collect_rows(groups_df)) == brute_force_clusters(rows)


def test_sample_documents_match_brute_force(spark, sample):
    rows = [row[:2] for row in read_table_rows(sample.folder, "documents")]
    assert Counter(
        collect_rows(queries.text_duplicates(spark, sample.folder))
    ) == brute_force_clusters(rows)


def test_shingle_hashes_do_not_collide_for_long_words():
    words = [
        ("w" * length)[:i] + "x" + "w" * (length - i)
        for length in range(70)
        for i in range(length)
    ]
    texts = [word.encode() for word in {*words, "w", "w\0"}]
    assert len(set(np.concatenate(minhash.shingle_sets(texts, 5)))) == len(texts)


def test_signature_uses_circular_shifts_of_second_permutation():
    first_perm, shifted_perms = minhash.permutations(8)
    second_perm = shifted_perms[:, 0]
    elements = (
        np.random.default_rng(1)
        .integers(minhash.UNIVERSE_SIZE, size=1_500)
        .astype(np.uint64)
    )
    expected = [
        np.roll(second_perm, -shift)[first_perm[elements]].min() for shift in range(8)
    ]
    assert minhash.minhash_signature(elements, 8).tolist() == expected
    assert all((np.bincount(perm) == 1).all() for perm in (first_perm, second_perm))


def test_band_collision_rate_matches_theoretical_probability():
    banding = minhash.Banding.reaching(0.75, 1e-5)
    unions = (
        np.random.default_rng(2).integers(2**63, size=(2_000, 40)).astype(np.uint64)
    )
    collisions = banding.buckets(list(unions[:, :35])) == banding.buckets(
        list(unions[:, 5:])
    )
    assert collisions.mean() == pytest.approx(0.75**banding.rows, rel=0.03)
    assert collisions.any(axis=1).all()
