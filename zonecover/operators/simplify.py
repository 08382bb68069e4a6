"""Simplify rings by removing visually insignificant points (Douglas and Peucker 1973)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.arrays import Shapes, split_into_lists
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.operators.shapes import MIN_RING_POINTS, layer_extent


def simplify_outlines(features: DataFrame, pixels: int) -> DataFrame:
    """Simplify every ring to a one-pixel tolerance, given that its layer spans ``pixels``.

    Adds ``max_error`` (the pixel size) and, per ring, the original ``n_points`` and the 1-based
    positions of the retained points in ``kept``. Each ring retains its endpoints and at least four
    points, or all of its points if it has fewer.
    """
    longer_side = F.greatest(
        F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    )
    tolerances = layer_extent(features).select(
        "layer_id", (longer_side / pixels).alias("max_error")
    )
    rings = F.col("geom.rings")

    def select_points(ring: Column, positions: Column) -> Column:
        return F.transform(positions, lambda position: F.element_at(ring, position))

    return (
        lookup(features, broadcast_if_small(tolerances), "layer_id")
        .withColumn("n_points", F.transform(rings, F.size))
        .withColumn(
            "kept",
            F.arrow_udf(_find_retained_positions, "array<array<int>>")(
                rings, "max_error"
            ),
        )
        .withColumn(
            "geom",
            F.col("geom").withField("rings", F.zip_with(rings, "kept", select_points)),
        )
    )


def _find_retained_positions(rings: pa.Array, max_error: pa.Array) -> pa.Array:
    shapes = Shapes.from_arrow(rings)
    sizes = shapes.points_per_ring
    starts = shapes.ring_starts
    ring_ids = np.repeat(np.arange(len(sizes)), sizes)
    tolerance = np.repeat(
        max_error.to_numpy(zero_copy_only=False), shapes.rings_per_shape
    )[ring_ids]
    points = shapes.x + 1j * shapes.y

    position = np.arange(len(ring_ids)) - starts[ring_ids] + 1
    keep_mask = (
        (position == 1)
        | (position == sizes[ring_ids])
        | (sizes[ring_ids] <= MIN_RING_POINTS)
    )
    pending_idx = np.flatnonzero(~keep_mask)
    while len(pending_idx):
        _split_until_within_tolerance(points, tolerance, keep_mask, pending_idx)
        # If a ring has too few points, restore the one closest to its simplified outline, as that
        # has the least effect on the error of the other points.
        is_undersized = (
            np.bincount(ring_ids[keep_mask], minlength=len(sizes)) < MIN_RING_POINTS
        )
        candidate_idx = np.flatnonzero(is_undersized[ring_ids] & ~keep_mask)
        _, distances = _distances_to_segments(points, keep_mask, candidate_idx)
        keep_mask[
            candidate_idx[_argmax_by_group(ring_ids[candidate_idx], -distances)]
        ] = True
        pending_idx = candidate_idx[~keep_mask[candidate_idx]]

    retained_counts = np.bincount(ring_ids[keep_mask], minlength=len(sizes))
    return split_into_lists(
        split_into_lists(pa.array(position[keep_mask], pa.int32()), retained_counts),
        shapes.rings_per_shape,
    )


def _split_until_within_tolerance(
    points: np.ndarray,
    tolerance: np.ndarray,
    keep_mask: np.ndarray,
    dropped_idx: np.ndarray,
) -> None:
    """Split each segment at its farthest point until all dropped points are within ``tolerance``.

    Vectorized across all rings. Updates ``keep_mask`` in place.
    """
    while len(dropped_idx):
        segment_ids, distances = _distances_to_segments(points, keep_mask, dropped_idx)
        farthest_idx = _argmax_by_group(segment_ids, distances)
        split_idx = farthest_idx[
            distances[farthest_idx] > tolerance[dropped_idx[farthest_idx]]
        ]
        keep_mask[dropped_idx[split_idx]] = True
        dropped_idx = dropped_idx[
            np.isin(segment_ids, segment_ids[split_idx]) & ~keep_mask[dropped_idx]
        ]


def _distances_to_segments(
    points: np.ndarray, keep_mask: np.ndarray, dropped_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the simplified segment spanning each dropped point and the point's distance to it."""
    retained_idx = np.flatnonzero(keep_mask)
    segment_ids = np.searchsorted(retained_idx, dropped_idx)
    start = points[retained_idx[segment_ids - 1]]
    direction = points[retained_idx[segment_ids]] - start
    offset = points[dropped_idx] - start
    fraction = np.divide(
        offset, direction, out=np.zeros_like(offset), where=direction != 0
    ).real
    return segment_ids, np.abs(offset - direction * fraction.clip(0, 1))


def _argmax_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each contiguous run of equal ``group_ids``."""
    is_group_start = np.diff(group_ids, prepend=-1) != 0
    group_max = np.maximum.reduceat(values, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    max_idx = np.flatnonzero(values == group_max)
    return max_idx[np.diff(group_ids[max_idx], prepend=-1) != 0]
