"""Helpers for vectorized processing of Arrow batches within a task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_ROWS = 1000
_BATCH_BYTES = 4 << 20


class Shapes(NamedTuple):
    """Columnar batch of shapes, stored as flat coordinate arrays with point and ring counts."""

    x: np.ndarray
    y: np.ndarray
    points_per_ring: np.ndarray
    rings_per_shape: np.ndarray

    @classmethod
    def from_arrow(cls, shapes: pa.ListArray) -> "Shapes":
        rings = shapes.flatten()
        x, y = (axis.to_numpy() for axis in rings.flatten().flatten())
        return cls(x, y, _list_lengths(rings), _list_lengths(shapes))

    def to_arrow(self) -> pa.ListArray:
        points = pa.StructArray.from_arrays(
            [pa.array(self.x), pa.array(self.y)], ["x", "y"]
        )
        return split_into_lists(
            split_into_lists(points, self.points_per_ring), self.rings_per_shape
        )

    @property
    def ring_starts(self) -> np.ndarray:
        return np.cumsum(self.points_per_ring) - self.points_per_ring


def split_into_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split an array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range into ``counts[i]`` consecutive integers starting at ``starts[i]``.

    Return parallel arrays of the range index ``i`` and the integer value.
    """
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - (np.cumsum(counts) - counts))[range_indices],
    )


def dense_ranks(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in Spark's sort order and each value's zero-based dense rank."""
    distinct = pc.unique(values).sort()
    return distinct, pc.index_in(values, distinct).to_numpy().astype(np.int64)


def batch_rows(
    rows: Iterable[dict], schema: pa.Schema, get_row_size: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Group variable-size rows into record batches, flushing at a byte or row count threshold."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += get_row_size(row)
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
