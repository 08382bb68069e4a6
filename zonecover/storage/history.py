"""The compacted history: ``year=2025/month=03/day=29/<vin>.parquet``, one file per vehicle-day.

Files hold the signals as columns and the raw payload too, so that compaction loses nothing.

``_event_ids`` is an index of which ids each day holds, as bitmaps. It assumes no order of the ids,
so looking for a message opens only files that can hold it, however unevenly the broker's partitions
advance. It is kept in ORC, so that ``*.parquet`` matches readings only, and is rebuilt if absent.
"""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecover.functions.signals import SIGNAL_TYPES, SIGNALS
from zonecover.operators import id_sets
from zonecover.operators.joins import (
    prefilter_by_keys,
    broadcast_if_small,
    lookup,
    restrict,
)
from zonecover.operators.messages import VIN_PATTERN
from zonecover.operators.series import VEHICLE_DAY_KEY, get_vehicle_days
from zonecover.session import repartition_across_cluster
from zonecover.sources.listing import list_files_in_subfolders, list_files
from zonecover.sources.tables import SCHEMAS, Tables
from zonecover.storage.folder import Folder, Location, in_hadoop
from zonecover.storage.named_files import read_parquet_files, write_parquet_files
from zonecover.storage.scratch import materialize, materialize_to_parquet

READING_KEY = ["vin", "event_id"]

_READING_COLUMNS = ["event_id", "vin", "ts", *SIGNALS]
_COLUMNS = [*_READING_COLUMNS, "payload"]
_SCHEMA = f"{SCHEMAS['telemetry_history']}, payload string"
# Like Spark's reader, treat names that start with a dot or an underscore as hidden.
_DATA_FILE_PATTERN = r"\Ayear=[^/]*(/[^._/][^/]*)+\.parquet\z"
_INDEX_DIR = "_event_ids"
_INDEX_SCHEMA = f"day_number int, {id_sets.BLOCKS_SCHEMA}"


class Period(NamedTuple):
    """An inclusive UTC date range from ``first`` to ``last``. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None


ALL_DAYS = Period()


class History:
    """Reads and appends to a history folder. A job that writes to it needs exclusive access."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._folder = Folder.at(spark, location)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days (all by default), adding ``day`` and ``file`` columns.

        Filters are pushed down, but the driver holds the full file listing in memory. Use ``scan``
        for many days of a large fleet.
        """
        folders = self._years() if days is None else map(_partition_path, days)
        existing_uris = [
            self._folder.uri_of(name) for name in folders if self._folder.exists(name)
        ]
        reader = self.spark.read.schema(_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(*existing_uris).withColumns(
            {"day": F.to_date("ts"), "file": F.col("_metadata.file_path")}
        )

    def scan(
        self, *columns: str, period: Period = ALL_DAYS, having: Sequence[str] = ()
    ) -> DataFrame:
        """Read ``columns`` for a ``period``, by default all except ``payload`` and ``file``.

        Listing and reading run on the executors, so this scales to any number of days and files.
        Large files are split across tasks, and partitions outside the period are not listed.

        ``having`` names selected signal columns that must be neither null nor false. If one of them
        is absent for a whole vehicle-day, only that file's footer is read.
        """
        listing = list_files(
            self.spark, self._folder.uri, partial(_partition_overlaps, *period)
        )
        files = listing.filter(F.col("path").rlike(_DATA_FILE_PATTERN))
        return self._open(files, columns or _READING_COLUMNS, having)

    def read_vehicle_days(self, vehicle_days: DataFrame, *columns: str) -> DataFrame:
        """Read ``columns`` for the given ``vin`` and ``day`` pairs without listing any folders."""
        return self._open(
            vehicle_days.select(_file_path_column("day").alias("path")), columns
        )

    def stored_keys(self, readings: DataFrame) -> DataFrame:
        """Return the ``(vin, event_id)`` keys of ``readings`` already stored under any day."""
        keys = readings.select(*READING_KEY)
        group_cols = ["day_number"]
        index_hits = id_sets.intersect_bitmaps(
            self._index(), materialize(id_sets.build_bitmap_words(keys)), group_cols
        )
        candidates = id_sets.with_membership(keys, index_hits, "is_held").filter(
            "is_held"
        )
        vehicle_days = candidates.select(
            "vin", F.date_from_unix_date("day_number").alias("day")
        ).distinct()
        stored = self.read_vehicle_days(vehicle_days, *READING_KEY)
        return broadcast_if_small(
            stored.join(keys.hint("merge"), READING_KEY, "left_semi")
        )

    def revisions(self) -> DataFrame:
        """Return a ``revision`` per ``day`` that changes whenever a merge adds rows to that day."""
        day = F.date_from_unix_date("day_number").alias("day")
        index_files = self._index().select(day, "_metadata.file_name").distinct()
        return index_files.groupBy("day").agg(
            F.bit_xor(F.xxhash64("file_name")).alias("revision")
        )

    def vehicles_on(self, days: DataFrame) -> DataFrame:
        """Return the ``(vin, day)`` pairs for the given days, listing only their partitions."""
        folders = repartition_across_cluster(
            days.select(_partition_path_column("day").alias("path")), "path"
        )
        files = list_files_in_subfolders(folders, self._folder.uri).filter(
            F.col("path").rlike(_DATA_FILE_PATTERN)
        )
        return get_vehicle_days(self._open(files, ["vin", "ts"]))

    def merge(self, readings: DataFrame) -> DataFrame:
        """Insert and return the readings whose ``(vin, event_id)`` key is not stored yet.

        ``readings`` must be unique by that key. Only vehicle-days with new rows are rewritten, each
        by atomically replacing its file with one containing the existing and new rows. A crash
        therefore loses no data, and rerunning the merge inserts only the rows still missing.
        """
        if "payload" not in readings.columns:
            readings = readings.withColumn("payload", F.lit(None).cast("string"))
        # Most steps below need only keys and timestamps; Parquet column pruning skips the payloads.
        output_rows = new_rows = materialize_to_parquet(readings.select(*_COLUMNS))
        if self._years():
            # Truncate the lineage of data read from existing files, as they will be overwritten.
            existing_keys = self.stored_keys(new_rows)
            new_rows = lookup(new_rows, existing_keys, READING_KEY, "left_anti").select(
                *_COLUMNS
            )
            if new_rows.isEmpty():
                return new_rows
            output_rows = new_rows.union(
                materialize(
                    self.read_vehicle_days(get_vehicle_days(new_rows), *_COLUMNS)
                )
            )

        # Update the index first, so a crash can leave false positives but never false negatives.
        self._extend_index(new_rows)
        files = output_rows.withColumn("path", _file_path_column("ts"))
        write_parquet_files(files, self._folder.uri, ["ts", "event_id"])
        return new_rows

    def _open(
        self, files: DataFrame, columns: Iterable[str], having: Sequence[str] = ()
    ) -> DataFrame:
        full_schema = StructType.fromDDL(f"{_SCHEMA}, file string")
        schema = StructType([full_schema[name] for name in columns])
        return read_parquet_files(files, self._folder.uri, schema, having)

    def _index(self) -> DataFrame:
        if not self._folder.exists(f"{_INDEX_DIR}/_SUCCESS"):
            self._extend_index(self.scan("ts", "event_id"))
        return self.spark.read.schema(_INDEX_SCHEMA).orc(
            self._folder.uri_of(_INDEX_DIR)
        )

    def _extend_index(self, readings: DataFrame) -> None:
        group_cols = ["day_number"]
        ids_by_day = readings.select(
            F.unix_date(F.to_date("ts")).alias(*group_cols), "event_id"
        )
        blocks = id_sets.pack_bitmap_blocks(
            id_sets.build_bitmap_words(ids_by_day, group_cols), group_cols
        )
        blocks.write.orc(self._folder.uri_of(_INDEX_DIR), mode="append")

    def _years(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith("year=")]


class HistoryTable:
    """Provides the query methods of ``History`` for any table of readings, using table scans."""

    def __init__(self, readings: DataFrame):
        self.spark = readings.sparkSession
        self._readings = readings

    def read(self) -> DataFrame:
        return self._readings.withColumn("day", F.to_date("ts"))

    def scan(
        self, *columns: str, period: Period = ALL_DAYS, having: Sequence[str] = ()
    ) -> DataFrame:
        readings, day = self._readings, F.to_date("ts")
        if period.first:
            readings = readings.filter(day >= period.first)
        if period.last:
            readings = readings.filter(day <= period.last)
        for signal in having:
            is_boolean = SIGNAL_TYPES[signal] == "boolean"
            readings = readings.filter(
                F.col(signal) if is_boolean else F.col(signal).isNotNull()
            )
        return readings.select(*(columns or _READING_COLUMNS))

    def read_vehicle_days(self, vehicle_days: DataFrame, *columns: str) -> DataFrame:
        return restrict(self.read(), vehicle_days, VEHICLE_DAY_KEY, bulky=True).select(
            *columns
        )

    def stored_keys(self, readings: DataFrame) -> DataFrame:
        candidates = prefilter_by_keys(
            self._readings.select(*READING_KEY), readings, "event_id"
        )
        return restrict(candidates, readings, READING_KEY, bulky=True).distinct()

    def revisions(self) -> DataFrame:
        # Stored readings are immutable, so an unchanged row count means the day is unchanged.
        return self.read().groupBy("day").agg(F.count("*").alias("revision"))

    def vehicles_on(self, days: DataFrame) -> DataFrame:
        return get_vehicle_days(restrict(self.read(), days, "day", bulky=True))


Readings = History | HistoryTable | DataFrame


def open_history(spark: SparkSession, data_dir: Location) -> History | HistoryTable:
    """Open ``telemetry_history`` in ``data_dir`` as either a compacted folder or a plain table."""
    location = f"{data_dir}/telemetry_history.parquet"
    file_system, index_path = in_hadoop(spark, f"{location}/{_INDEX_DIR}")
    if file_system.isDirectory(index_path.getParent()) and file_system.exists(
        index_path
    ):
        return History(spark, location)
    return HistoryTable(Tables(spark, data_dir)["telemetry_history"])


def as_history(history: Readings) -> History | HistoryTable:
    return HistoryTable(history) if isinstance(history, DataFrame) else history


def _partition_path(day: date) -> str:
    return f"year={day.year:04}/month={day:%m}/day={day:%d}"


def _partition_overlaps(first: date | None, last: date | None, folder: str) -> bool:
    """Return whether a year, month or day partition overlaps the range ``first`` to ``last``."""
    date_parts = tuple(
        map(int, re.findall(r"(?:year|month|day)=([-+]?[0-9]+)", folder))
    )
    lower, upper = (
        bound.timetuple()[: len(date_parts)] if bound else date_parts
        for bound in (first, last)
    )
    return folder.startswith("year=") and lower <= date_parts <= upper


def _partition_path_column(time: str) -> Column:
    day = F.to_date(time).cast("string")
    return F.regexp_replace(day, r"(.+)-(\d\d)-(\d\d)", "year=$1/month=$2/day=$3")


def _file_path_column(time: str) -> Column:
    # Hash malformed VINs, since they may not be valid file names.
    stem = F.when(F.col("vin").rlike(VIN_PATTERN), F.col("vin")).otherwise(
        F.sha2("vin", 256)
    )
    return F.concat(_partition_path_column(time), F.lit("/"), stem, F.lit(".parquet"))
