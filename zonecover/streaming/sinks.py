"""Helpers for starting streaming queries and writing their output.

Each stream stores its checkpoint and output in the same folder. With a ``trigger_interval`` it runs
until stopped; without one it processes the available data and terminates. A micro-batch writes only
its changes and never reads the stored result. ``jobs.folding`` compacts that result for fast reads.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonecover.session import enable_rocksdb_state_store
from zonecover.storage.batches import BatchStore, Combine
from zonecover.storage.folder import Delete, Location
from zonecover.streaming.seen_ids import SEEN_BEFORE, SeenIdStore

ROWS_DIR = "rows"


class RunningStream(NamedTuple):
    """A handle to a started streaming query. ``table()`` reads the output written so far."""

    query: StreamingQuery
    table: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.table()


def start(
    writer: DataStreamWriter, folder: Location, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``folder`` if one exists."""
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        )
    return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()


def append_to_table(
    df: DataFrame, folder: Location, trigger_interval: timedelta | None
) -> RunningStream:
    """Append a stream to a Parquet table with exactly-once semantics."""
    spark = df.sparkSession
    path = f"{folder}/{ROWS_DIR}"
    enable_rocksdb_state_store(spark)
    query = start(
        df.writeStream.format("parquet").option("path", path), folder, trigger_interval
    )
    return RunningStream(query, lambda: spark.read.schema(df.schema).parquet(path))


def upsert_to_table(
    aggregates: DataFrame,
    get_latest: Combine,
    folder: Location,
    trigger_interval: timedelta | None,
) -> RunningStream:
    """Upsert a streaming aggregation into a table. ``get_latest`` picks each group's latest row."""
    enable_rocksdb_state_store(aggregates.sparkSession)
    store = BatchStore(
        aggregates.sparkSession, f"{folder}/{ROWS_DIR}", aggregates.schema
    )
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        partial(store_changes, store)
    )
    return RunningStream(
        start(writer, folder, trigger_interval), lambda: get_latest(store.read())
    )


def store_changes(stored: BatchStore, changed: DataFrame, batch: int) -> None:
    """Write an aggregation's updates. Replayed batches still run to advance the state store."""
    if not stored.write(changed, batch):
        changed.write.format("noop").mode("append").save()


def write_with_deduplication(
    deliveries: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    combine: Combine,
    folder: Location,
    trigger_interval: timedelta | None,
    delete: Delete | None = None,
) -> RunningStream:
    """Add the ``seen_before`` flag to each micro-batch, apply ``transform`` and write the result.

    ``combine`` merges the stored batches on read. Event IDs are stored as bitmaps alongside the
    table, and obsolete bitmap files are passed to ``delete``.
    """
    spark = deliveries.sparkSession
    schema = transform(deliveries.withColumn(SEEN_BEFORE, F.lit(False))).schema
    store = BatchStore(spark, f"{folder}/{ROWS_DIR}", schema)
    seen_ids = SeenIdStore(spark, f"{folder}/seen_ids", delete)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write(transform(seen_ids.mark(batch_df, batch_id)), batch_id)

    query = start(
        deliveries.writeStream.foreachBatch(write_batch), folder, trigger_interval
    )
    return RunningStream(query, lambda: combine(store.read()))
