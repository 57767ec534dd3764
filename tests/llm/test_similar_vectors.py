"""Test lattice LSH and near-duplicate vector detection against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from plotlex.llm import similar_vectors
from plotlex.llm.lattice import E8_ROOTS, LatticeIndex, nearest_e8_points
from plotlex.llm.similar_vectors import near_duplicate_vectors
from tests.compare import collect_rows
from tests.llm.corpus import reference_connected_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2_000, 8))
    nearest = nearest_e8_points(points)
    assert len(E8_ROOTS) == 240 and ((E8_ROOTS**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("n_vectors", [1_000, 10**9])
def test_pairs_at_threshold_collide_and_random_pairs_rarely_do(n_vectors):
    rng = np.random.default_rng(2)
    index = LatticeIndex.reaching(0.95, 0.995, n_vectors)
    base_vectors = l2_normalize(rng.normal(size=(1_000, 64)))
    a = index.cells(base_vectors)
    b = index.cells(rotate_to_cosine(rng, base_vectors, 0.95))
    assert ((a == b[..., :1]) | (b == a[..., :1])).any(axis=(1, 2)).mean() >= 0.98
    assert (a[1:, :, 0] == a[:-1, :, 0]).mean() <= max(200 / n_vectors, 1e-4)


def test_matches_pairs_just_above_threshold_and_none_below(frame):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(500, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(rng, base_vectors, 0.9501),
            rotate_to_cosine(rng, base_vectors, 0.9499),
        ]
    )
    rows = sorted(
        collect_rows(
            near_duplicate_vectors(frame(enumerate(vectors.tolist()), VECTORS_SCHEMA))
        )
    )
    assert sum(row[1:] == (1, row[0] - 500, False) for row in rows[500:1_000]) >= 490
    assert rows[1_000:] == [(n, 0, n, True) for n in range(1_000, 1_500)]


def test_handles_edge_case_vectors_and_skewed_cell_with_small_tiles(
    cluttered, large_scale, monkeypatch
):
    monkeypatch.setattr(similar_vectors, "_TILE_SIDE", 40)
    rng = np.random.default_rng(4)
    centres = l2_normalize(rng.normal(size=(30, 16)))
    dense_cluster = rotate_to_cosine(rng, centres[[0] * 120], 0.975)
    vectors = np.vstack(
        [
            centres,
            dense_cluster,
            dense_cluster[[0] * 50],
            1e200 * centres[:3],
            1e-200 * centres[:3],
        ]
    )
    ids = [*rng.permutation(len(vectors) - 1).tolist(), 7]
    normalized = l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))
    adjacency = normalized @ normalized.T >= 0.95
    labels = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = [
        (n, row.sum() - 1, labels[n], labels[n] == n) for n, row in zip(ids, adjacency)
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [-np.inf],
    ] * 2
    edge_case_rows = [
        *enumerate([*invalid_vectors, [1.0, 0.0, 0.0]], 1_000),
        (None, centres[0].tolist()),
    ]
    expected += [(n, 0, n, True) for n, _ in edge_case_rows] + [
        (-1, 1, -2, False),
        (-2, 1, -2, True),
    ]
    rows = [
        *zip(ids, vectors.tolist()),
        *edge_case_rows,
        (-1, [1.0, 0.0]),
        (-2, [3.0, -0.0]),
    ]
    groups_df = near_duplicate_vectors(
        cluttered(rows, VECTORS_SCHEMA, large_scale), recall=1 - 1e-7
    )
    assert Counter(collect_rows(groups_df)) == Counter(expected)
