"""Locality-sensitive hashing of unit vectors on the E8 lattice, the densest in eight dimensions."""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from cohortmill.llm.batches import splitmix64

# The 240 shortest lattice vectors. Each is the offset from a cell to one of its neighbours.
ROOTS = np.array(
    [
        *(v for v in product((-1, 0, 1), repeat=8) if v.count(0) == 6),
        *(v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0),
    ]
)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each 8-dimensional row (Conway and Sloane, 1982).

    E8 is the union of the integer vectors with an even sum and those vectors shifted by one half.
    """
    int_points = _nearest_even(points)
    half_int_points = _nearest_even(points - 0.5) + 0.5
    is_int_closer = np.square(points - int_points).sum(1) <= np.square(
        points - half_int_points
    ).sum(1)
    return np.where(is_int_closer[:, None], int_points, half_int_points)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(1) % 2)
    error = points[odd_rows] - rounded[odd_rows]
    max_error_dims = np.abs(error).argmax(1)
    rounded[odd_rows, max_error_dims] += np.where(
        error[np.arange(len(odd_rows)), max_error_dims] < 0, -1, 1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` random projections, each onto ``lattices`` copies of E8.

    In each table, a vector is assigned to its own cell and the ``probes`` nearest neighbouring
    cells. Projections are scaled so that two vectors at the similarity threshold are on average
    ``spread`` apart per axis. The defaults give over 95% recall at the threshold and nearly full
    recall for closer pairs. For billions of vectors, increase ``spread`` to reduce collisions and
    add more tables.
    """

    tables: int = 12
    lattices: int = 4
    probes: int = 3
    spread: float = 0.13
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return a row of ``tables * (1 + probes)`` cell keys for each unit vector."""
        n_vectors = len(unit_vectors)
        shape = (len(unit_vectors), self.tables, self.lattices, 8)
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        scale = self.spread / math.sqrt(max(2 - 2 * min_cosine, 1e-12))
        projection = rng.normal(0, scale, (unit_vectors.shape[1], math.prod(shape[1:])))
        points = (
            unit_vectors @ projection + rng.uniform(0, 2, projection.shape[1])
        ).reshape(-1, 8)
        lattice_points = nearest_points(points)

        # The key is linear in the lattice point, so a neighbour's key takes a single addition.
        coefficients = rng.integers(-(2**63), 2**63, shape[1:])
        base_keys = (
            (2 * lattice_points).astype(np.int64).reshape(shape) * coefficients
        ).sum((2, 3))
        base_keys += rng.integers(-(2**63), 2**63, self.tables)
        key_offsets = (coefficients @ (2 * ROOTS.T).astype(np.int64)).reshape(
            self.tables, -1
        )
        probe_scores = ((points - lattice_points) @ ROOTS.T).reshape(
            n_vectors, self.tables, -1
        )
        keys = [base_keys]
        for _ in range(self.probes):
            nearest = probe_scores.argmax(2)
            keys.append(base_keys + key_offsets[np.arange(self.tables), nearest])
            np.put_along_axis(probe_scores, nearest[..., None], -np.inf, 2)
        return splitmix64(np.concatenate(keys, 1)).view(np.int64)
