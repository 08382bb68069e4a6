"""Streaming output stored as plain Parquet, with one folder per micro-batch.

::

    <folder>/batches=32-32/...    rows of Spark micro-batch 32, with that ID in the batch column
    <folder>/batches=0-31/...     earlier batches, compacted into one

Like Spark's checkpoint files, each folder is committed by a rename once it is fully written.
Committed batches are skipped on replay, so a crash neither loses nor duplicates rows.
"""

import math
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecover.sources.listing import list_files
from zonecover.storage.folder import Delete, Folder, Location
from zonecover.storage.named_files import publish_table

# Merges the rows of several batches into a single equivalent batch.
Combine = Callable[[DataFrame], DataFrame]

_BATCH_NAME_PATTERN = re.compile(r"batches=(\d+)-(\d+)")


def as_appended(rows: DataFrame) -> DataFrame:
    """Combine batches with append semantics, keeping every row."""
    return rows.drop("batch")


def latest_by(*key_cols: str) -> Combine:
    """Return a combine function that keeps the row from the latest batch for each key."""

    def combine(rows: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(*rows.drop(*key_cols, "batch").columns), "batch"
        ).alias("newest")
        deduplicated = rows.groupBy(*key_cols).agg(latest).select(*key_cols, "newest.*")
        return deduplicated.select(*rows.drop("batch").columns)

    return combine


class BatchStore:
    """A folder of micro-batches. Reading without a ``schema`` requires at least one batch.

    Set ``sorted_by`` to a lookup column to sort rows by it and write small Parquet pages, so that
    a filter on that column can skip most of the data.
    """

    PAGE_ROWS = 256

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        schema: StructType | str | None = None,
        sorted_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder.at(spark, folder)
        self._sorted_by = sorted_by
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        """Write a batch idempotently and return whether it was new."""
        if is_new := all(last < batch_id for _, last in self._spans()):
            self._publish(rows, batch_id, batch_id)
        return is_new

    def read(self, first: int = 0, last: float = math.inf) -> DataFrame:
        """Read a range of batches (all by default), including the ``batch`` column."""
        reader = self._spark.read
        if self._schema is not None:
            reader = reader.schema(StructType(list(self._schema)).add("batch", "long"))
        folder_names = (_format_batch_name(*span) for span in self._spans(first, last))
        return reader.parquet(*map(self._folder.uri_of, folder_names))

    def fold(
        self, combine: Combine, delete: Delete | None = None, first: int = 0
    ) -> None:
        """Compact the batches from ``first`` onward and pass the superseded files to ``delete``.

        The latest batch is excluded because the stream may need to replay it.
        """
        spans = self._spans(first)[:-1]
        if not spans:
            return
        first, last = spans[0][0], spans[-1][1]
        if len(spans) > 1:
            self._publish(combine(self.read(first, last)), first, last)
        covered = (
            span
            for span in self._stored_spans()
            if first <= span[0] and span[1] <= last
        )
        self._release(covered, delete)

    def fold_recent(self, combine: Combine, delete: Delete | None = None) -> None:
        """Run ``fold`` on the batches since the last compaction, so no row is rewritten twice.

        Superseded files left over from an earlier compaction are also passed to ``delete``.
        """
        compacted_ends = (last for first, last in self._spans() if first < last)
        self.fold(combine, first=max(compacted_ends, default=-1) + 1)
        self._release(self._stored_spans(), delete)

    def _release(self, spans: Iterable[tuple[int, int]], delete: Delete | None) -> None:
        """Call ``delete`` on the files of any ``spans`` superseded by a wider batch range."""
        superseded = {
            _format_batch_name(*span) for span in set(spans) - set(self._spans())
        }
        if delete and superseded:
            uri = F.concat(F.lit(f"{self._folder.uri}/"), "path").alias("uri")
            files = list_files(self._spark, self._folder.uri, superseded.__contains__)
            delete(files.filter(F.col("path").contains("/")).select(uri))

    def _publish(self, rows: DataFrame, first: int, last: int) -> None:
        rows = rows.withColumn("batch", F.lit(last).cast("long"))
        options = {}
        if self._sorted_by:
            rows = rows.sortWithinPartitions(self._sorted_by)
            options["parquet.page.row.count.limit"] = self.PAGE_ROWS
        publish_table(rows, self._folder, _format_batch_name(first, last), **options)

    def _spans(self, first: int = 0, last: float = math.inf) -> list[tuple[int, int]]:
        """Return the first and last batch ID of each non-superseded folder in a range."""
        active_spans: list[tuple[int, int]] = []
        for span in sorted(self._stored_spans(), key=lambda span: (span[0], -span[1])):
            if not active_spans or span[0] > active_spans[-1][1]:
                active_spans.append(span)
        return [span for span in active_spans if first <= span[0] and span[1] <= last]

    def _stored_spans(self) -> list[tuple[int, int]]:
        matches = filter(None, map(_BATCH_NAME_PATTERN.fullmatch, self._folder.names()))
        return [(int(match[1]), int(match[2])) for match in matches]


def _format_batch_name(first: int, last: int) -> str:
    return f"batches={first}-{last}"
