"""Exact nearest-neighbour search in a codebook using Orchard's algorithm (1991).

Each entry has a list of the other entries, sorted by distance. A search scans the list of its
current best entry and restarts on a closer entry's list as soon as it finds one. By the triangle
inequality, an entry more than twice as far from the best entry as the point is cannot be as close,
so the scan stops there. Visited entries are tracked so that no distance is computed twice.
"""

import math
from functools import cached_property
from typing import NamedTuple

import numpy as np

_END_OF_LIST = np.iinfo(np.int64).max


class NearestEntries(NamedTuple):
    """Each point's nearest ``entry`` and squared ``distance``, and the count of distances computed."""

    entry: np.ndarray
    distance: np.ndarray
    n_measured: int


class OrchardSearch:
    """Precomputed neighbour lists for a codebook whose ``entries`` are integer row vectors."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        pairwise_distances = np.stack(
            [_squared_norms(entries - entry) for entry in entries]
        )
        self._most_central = pairwise_distances.max(axis=1).argmin()
        np.fill_diagonal(
            pairwise_distances,
            math.inf if pairwise_distances.dtype == object else _END_OF_LIST,
        )
        # Flatten the lists. Each ends with its own entry, at a sentinel distance that stops the scan.
        self._listed = pairwise_distances.argsort(axis=1, kind="stable").ravel()
        self._apart = np.sort(pairwise_distances, axis=1).ravel()

    def nearest(self, points: np.ndarray) -> NearestEntries:
        """Find each point's nearest entry in one vectorized search. Ties go to the lowest index."""
        n_entries = len(self.entries)
        active_idx = np.arange(len(points))
        best_entry = np.full(len(points), self._most_central)
        best_distance = _squared_norms(points - self.entries[self._most_central])
        visited = np.zeros((len(points), n_entries), bool)
        visited[:, self._most_central] = True

        cursor = best_entry * n_entries
        while len(active_idx):
            within_bound = self._apart[cursor] <= 4 * best_distance[active_idx]
            active_idx = active_idx[within_bound]
            cursor = cursor[within_bound]
            candidates = self._listed[cursor]
            unvisited = np.flatnonzero(~visited[active_idx, candidates])
            point_idx = active_idx[unvisited]
            entry_idx = candidates[unvisited]
            visited[point_idx, entry_idx] = True
            distances = _squared_norms(
                points.take(point_idx, 0) - self.entries.take(entry_idx, 0)
            )
            is_better = distances < best_distance[point_idx] + (
                entry_idx < best_entry[point_idx]
            )
            point_idx = point_idx[is_better]
            entry_idx = entry_idx[is_better]
            best_entry[point_idx], best_distance[point_idx] = (
                entry_idx,
                distances[is_better],
            )
            cursor += 1
            cursor[unvisited[is_better]] = entry_idx * n_entries
        return NearestEntries(best_entry, best_distance, int(visited.sum()))


class ArbitraryPrecisionSearch:
    """``OrchardSearch`` for entries and points whose squared distances may overflow int64.

    Such points fall back to Python integers, which is slow. A small-magnitude point always uses
    int64 if at least one entry is small too, since that entry is closer than any that could
    overflow. An outlier, even one in the codebook, therefore does not slow down the other rows.
    """

    def __init__(self, entries: np.ndarray):
        width = entries.shape[1]
        magnitudes = np.abs(entries).max(axis=1)
        # With components up to this limit, four times a squared distance still fits in int64.
        safe_limit = math.isqrt(2**58 // width)
        fast_path_limit = safe_limit // (2 * math.isqrt(width) + 4)
        self._entries = entries
        self._safe = np.flatnonzero(magnitudes <= safe_limit)
        self._ordinary = fast_path_limit if magnitudes.min() <= fast_path_limit else -1

    def nearest(self, points: np.ndarray) -> NearestEntries:
        """Find each point's nearest entry. See ``OrchardSearch.nearest``."""
        use_int64 = np.abs(points).max(axis=1) <= self._ordinary
        best_entry = np.zeros(len(points), np.intp)
        n_measured = 0
        best_distance = np.zeros(len(points), np.int64 if use_int64.all() else object)
        if use_int64.any():
            result = self._in_64_bits.nearest(
                points[use_int64].astype(np.int64, copy=False)
            )
            best_entry[use_int64], best_distance[use_int64] = (
                self._safe[result.entry],
                result.distance,
            )
            n_measured += result.n_measured
        if not use_int64.all():
            result = self._unbounded.nearest(points[~use_int64].astype(object))
            best_entry[~use_int64], best_distance[~use_int64] = (
                result.entry,
                result.distance,
            )
            n_measured += result.n_measured
        return NearestEntries(best_entry, best_distance, n_measured)

    @cached_property
    def _in_64_bits(self) -> OrchardSearch:
        return OrchardSearch(self._entries[self._safe].astype(np.int64))

    @cached_property
    def _unbounded(self) -> OrchardSearch:
        return OrchardSearch(self._entries.astype(object))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    if vectors.dtype == object:
        return (vectors * vectors).sum(axis=1)
    return np.einsum("ij,ij->i", vectors, vectors)
