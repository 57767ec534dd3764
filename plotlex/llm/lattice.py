"""Locality-sensitive hashing with the E8 lattice.

E8 is the best known quantizer in eight dimensions, so nearby points fall into different cells less
often than in a grid of the same density. Each hash table projects a unit vector onto a few blocks
of eight coordinates and decodes each block to its nearest lattice point (Conway and Sloane, 1982).
Those points identify the vector's primary cell. Multi-probe lookup also checks the adjacent cells
whose facets are closest to the vector.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product

import numpy as np

# The 240 shortest lattice vectors: the offsets from any cell to those that share a facet with it.
E8_ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if np.count_nonzero(point) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)

SKETCH_BITS = 128

# Standard deviation of the projected per-coordinate difference between two vectors exactly at the
# similarity threshold, in lattice units.
_THRESHOLD_SPREAD = 0.125

# Target number of unrelated vectors per cell, used to choose the number of blocks per table.
_FALSE_CANDIDATES_PER_CELL = 128

_MAX_BLOCKS = 8
_TRIALS = 20_000
_POINTS_AT_ONCE = 4096


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis. E8 is the union of D8 and D8 + 1/2."""
    integer = _nearest_d8(points)
    half_integer = _nearest_d8(points - 0.5) + 0.5
    integer_dist, half_dist = (
        ((points - x) ** 2).sum(axis=-1, keepdims=True) for x in (integer, half_integer)
    )
    return np.where(integer_dist <= half_dist, integer, half_integer)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round to D8: if the rounded sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(axis=-1)[..., None] == np.arange(8)
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_max_error * parity * np.where(error >= 0, 1, -1)


@dataclass(frozen=True)
class LatticeIndex:
    """LSH table parameters. The index is data-independent and requires no fitting."""

    scale: float
    tables: int
    blocks: int
    probes: int

    @classmethod
    def reaching(
        cls, min_cosine: float, recall: float, n_vectors: int, probes: int = 2
    ) -> "LatticeIndex":
        """Size an index so that a pair exactly at ``min_cosine`` collides with probability ``recall``.

        The projected difference of two vectors is Gaussian and depends only on their distance, so
        the per-table collision probability is estimated by Monte Carlo sampling of such differences.
        """
        scale = _THRESHOLD_SPREAD / math.sqrt(max(2 - 2 * min_cosine, 1e-3))
        rng = np.random.default_rng(0)

        def estimate_collision_prob(index: LatticeIndex, distance: float) -> float:
            points_a = rng.uniform(0, 2, (_TRIALS, 1, index.blocks, 8))
            points_b = points_a + rng.normal(0, scale * distance, points_a.shape)
            cells_a = index._cells_of(points_a)
            cells_b = index._cells_of(points_b)
            return (
                ((cells_a == cells_b[..., :1]) | (cells_b == cells_a[..., :1]))
                .any(axis=-1)
                .mean()
            )

        false_positive_rate = (
            estimate_collision_prob(cls(scale, 1, 1, 0), math.sqrt(2)) + 1 / _TRIALS
        )
        required_blocks = math.log(
            max(n_vectors, 1) / _FALSE_CANDIDATES_PER_CELL
        ) / -math.log(false_positive_rate)
        single_table = cls(
            scale, 1, min(max(math.ceil(required_blocks), 2), _MAX_BLOCKS), probes
        )
        table_recall = estimate_collision_prob(single_table, _THRESHOLD_SPREAD / scale)
        return replace(
            single_table,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-table_recall)),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit cell ids indexed by ``[vector, table, probe]``; probe 0 is the primary cell.

        Vectors and projections are quantized to fixed-point values. This makes all sums exact, so
        every task computes the same cells for a given vector.
        """
        projection, shift = _random_projection(
            unit_vectors.shape[1], self.tables * self.blocks * 8, self.scale
        )
        points = _quantize(unit_vectors, 20) @ projection + shift
        return self._cells_of(points.reshape(-1, self.tables, self.blocks, 8))

    def _cells_of(self, points: np.ndarray) -> np.ndarray:
        # A cell id is linear in its lattice points, so crossing a facet adds a constant offset.
        rng = np.random.default_rng(1)
        multipliers = rng.integers(2**63, size=(self.blocks, 8))
        salts = rng.integers(2**63, size=self.tables)
        neighbor_offsets = (multipliers @ (2 * E8_ROOTS.T).astype(np.int64)).ravel()
        results = []
        batch_size = max(_POINTS_AT_ONCE // (self.tables * self.blocks), 1)
        for batch in np.split(points, range(batch_size, len(points), batch_size)):
            nearest = nearest_e8_points(batch)
            cells = [
                ((2 * nearest).astype(np.int64) * multipliers).sum(axis=(2, 3)) + salts
            ]
            root_projections = (batch - nearest).reshape(-1, 8) @ E8_ROOTS.T
            facet_scores = root_projections.reshape(
                len(batch), self.tables, len(neighbor_offsets)
            )
            for _ in range(self.probes):
                nearest_facet = facet_scores.argmax(axis=-1)
                np.put_along_axis(
                    facet_scores, nearest_facet[..., None], -np.inf, axis=-1
                )
                cells.append(cells[0] + neighbor_offsets[nearest_facet])
            results.append(np.stack(cells, axis=-1))
        return np.concatenate(results)


def sign_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Return each vector's ``SKETCH_BITS`` random-hyperplane signs, packed into 64-bit integers."""
    hyperplanes, _ = _random_projection(unit_vectors.shape[1], SKETCH_BITS, 1.0)
    return np.packbits(_quantize(unit_vectors, 20) @ hyperplanes > 0, axis=1).view(
        np.int64
    )


def max_hamming_distance(min_cosine: float, miss_rate: float) -> int:
    """Return the sketch distance a pair at ``min_cosine`` exceeds with probability <= ``miss_rate``."""
    flip_prob = math.acos(min_cosine) / math.pi
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob > miss_rate:
            return bits
    return 0


@lru_cache(maxsize=8)
def _random_projection(
    dimensions: int, width: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a Gaussian projection matrix and a shift drawn uniformly over one lattice period."""
    rng = np.random.default_rng([dimensions, width])
    matrix = rng.normal(0, scale, (dimensions, width))
    return _quantize(matrix, 12), _quantize(rng.uniform(0, 2, width), 12)


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2.0**bits) / 2.0**bits
