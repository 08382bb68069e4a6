"""Cross-polytope locality-sensitive hashing for angular distance (Andoni et al., 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated
in O(d log d) by three rounds of random sign flips, each followed by a Hadamard transform.
"""

import math

import numpy as np

_ROTATION_STEPS = 3


class CrossPolytopeHash:
    """Independent hash tables, each with at least ``min_buckets`` buckets.

    Bucket IDs are unique across tables. Each table's key combines one full cross-polytope hash with
    as many more as are needed to reach ``min_buckets``; the last of these may use fewer axes.
    """

    def __init__(
        self, dimension: int, n_tables: int, min_buckets: float, seed: int = 0
    ):
        self.n_tables = n_tables
        self.width = 1 << max(dimension - 1, 1).bit_length()
        self._axes = [self.width]
        while self.n_buckets < min_buckets:
            self._axes.append(
                min(self.width, math.ceil(min_buckets / self.n_buckets / 2))
            )
        shape = n_tables, len(self._axes), _ROTATION_STEPS, self.width, 1
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    @property
    def n_buckets(self) -> int:
        """The number of buckets in one table."""
        return math.prod(2 * n_axes for n_axes in self._axes)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` buckets per unit vector and table, primary bucket first."""
        by_table = [
            self._probes_in(table, vectors, n_probes) for table in range(self.n_tables)
        ]
        return np.stack(by_table, axis=1)

    def _probes_in(self, table: int, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        buckets = np.full((len(vectors), 1), table)
        scores = np.zeros((len(vectors), 1))
        for sign_flips, n_axes in zip(self._signs[table], self._axes):
            rotated = vectors.T
            for signs in sign_flips:
                rotated = hadamard(rotated * signs)
            projections = rotated[:n_axes].T
            vertices, vertex_scores = _top_k(
                np.hstack([projections, -projections]), n_probes
            )
            candidates = buckets[:, :, None] * 2 * n_axes + vertices[:, None, :]
            candidate_scores = scores[:, :, None] + vertex_scores[:, None, :]
            top_indices, scores = _top_k(
                candidate_scores.reshape(len(vectors), -1), n_probes
            )
            buckets = np.take_along_axis(
                candidates.reshape(len(vectors), -1), top_indices, axis=1
            )
        return buckets


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-2 length."""
    length, n_columns = columns.shape
    for level in range(length.bit_length() - 1):
        pairs = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return columns.reshape(length, n_columns) / math.sqrt(length)


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest entries, in descending order."""
    indices = (
        np.argsort(-values, kind="stable")[:, :k]
        if k > 1
        else values.argmax(1)[:, None]
    )
    return indices, np.take_along_axis(values, indices, axis=1)
