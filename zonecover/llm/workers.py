"""Helpers for broadcasting models to Python workers and limiting Arrow batch sizes."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

BATCH_BYTES = "4m"

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    The setting is session-wide, as Spark has no per-operator option. At the default of 64 MiB, the
    JVM and Python copies of a batch use several hundred megabytes of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its class definition, so executors do not need it installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slices(
    batch: pa.RecordBatch, row_sizes: pa.Array, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(row_sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(batch):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + max_size, side="right") - 1,
        )
        yield batch.slice(start, end - start)
        start = end
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
