"""The landing area, where messages are staged as JSON Lines until their day is compacted.

::

    temp/<vin>/day=<day>/<batch>_....json          accepted messages, partitioned by UTC event date
    rejected/<reason>/day=<day>/<batch>_....json   messages without a valid VIN or timestamp

External programs may write JSON files with any name and any dates into a vehicle's folder. Only
``day=`` partitions guarantee which date they contain, so only those are ever pruned.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecover.operators.intake import BUFFER_SIZE
from zonecover.operators.joins import broadcast_if_small, lookup, restrict
from zonecover.operators.messages import rejection_reason
from zonecover.operators.plain_json import PlainJsonParser
from zonecover.operators.strict_json import Member, read_members
from zonecover.session import repartition_across_cluster
from zonecover.sources.listing import list_files_in_subfolders, list_files, read_lines
from zonecover.sources.tables import SCHEMAS
from zonecover.storage.folder import Folder, Location
from zonecover.storage.named_files import write_files
from zonecover.storage.scratch import materialize

ACCEPTED, REJECTED = "temp", "rejected"

# To limit skew, a vehicle with more messages than this in one batch is salted across several tasks.
LANE_ROWS = 100_000

_BUFFER_KEY = ["folder", "batch"]
_LANE_KEY = [*_BUFFER_KEY, "lane"]
_DAY_PARTITION_PATTERN = r"\A[^/]+/day=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_BUFFER_FILE_PATTERN = r"\A(.+)/([^/]+)_[0-9A-F]+_[0-9]+\.json\z"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_TIME_PATTERN = r"\A(\d{4}|\+\d{5,6})-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z\z"
_LINE_SCHEMA = {
    "event_id": "long",
    **dict.fromkeys(["vin", "ts", "payload", "received_at"], "string"),
}


class LandingArea:
    """Writes and reads a landing area."""

    def __init__(self, spark: SparkSession, location: Location):
        self._spark = spark
        self._folder = Folder.at(spark, location)

    def land_by_vehicle(
        self, deliveries: DataFrame, batch: Column | str, buffer_size: int = BUFFER_SIZE
    ) -> None:
        """Write all deliveries, including duplicates, to files of at most ``buffer_size`` lines.

        ``batch`` is a batch name or a column of per-row batch names. File names depend only on the
        batch's name and rows, so a retry after a crash rewrites the same files without duplicating
        data, and different rows never overwrite them. ``deliveries`` is evaluated once.
        """
        routed = deliveries.select(
            _partition_path_column(), F.lit(batch).alias("batch"), *_LINE_SCHEMA
        )
        routed = routed.persist()
        try:
            write_files(
                _with_file_columns(routed, buffer_size),
                self._folder.uri,
                ["line_no"],
                by=_LANE_KEY,
            )
        finally:
            routed.unpersist()

    def not_landed(self, deliveries: DataFrame, batch: Column) -> DataFrame:
        """Return the deliveries not yet written to any accepted or rejected file of their batches.

        Only the target partitions of these deliveries are listed.
        """
        if not any(map(self._folder.exists, (ACCEPTED, REJECTED))):
            return deliveries
        buffer_keys = materialize(
            deliveries.select(_partition_path_column(), batch.alias("batch")).distinct()
        )
        folders = repartition_across_cluster(
            buffer_keys.select(F.col("folder").alias("path")), "path"
        ).distinct()
        listing = list_files_in_subfolders(folders, self._folder.uri).select(
            F.col("path").alias("file_path"),
            "n_bytes",
            F.regexp_extract("path", _BUFFER_FILE_PATTERN, 1).alias("folder"),
            F.regexp_extract("path", _BUFFER_FILE_PATTERN, 2).alias("batch"),
        )
        batch_files = restrict(listing, buffer_keys, _BUFFER_KEY)
        landed_ids = broadcast_if_small(
            self.lines_of(batch_files).select("event_id").distinct()
        )
        return lookup(deliveries, landed_ids, "event_id", "left_anti")

    def lines(self, day: date | None = None) -> DataFrame:
        """Parse the non-empty lines of all accepted files, or of those that may contain ``day``.

        ``sound`` marks valid lines: JSON objects with an integer ``event_id``, a string ``vin``
        and a well-formed ``ts``. ``file_path`` and ``place`` give the source file and position.
        """
        return self.lines_of(self.files(day, day) if day else self.files())

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Parse the given ``files`` as described in ``lines``."""
        members = {
            name: Member(name, data_type) for name, data_type in _LINE_SCHEMA.items()
        }
        raw_lines = read_lines(
            files.withColumnRenamed("file_path", "path"),
            self._folder.uri,
            PlainJsonParser(members),
        ).withColumnRenamed("path", "file_path")
        timestamp_cols = {
            name: F.when(
                F.col(name).rlike(_TIME_PATTERN), F.col(name).try_cast("timestamp_ntz")
            )
            for name in ("ts", "received_at")
        }
        is_valid = (
            F.col("event_id").isNotNull()
            & F.col("vin").isNotNull()
            & F.col("ts").isNotNull()
        )
        parsed = read_members(raw_lines, "line", members, known="plain")
        return parsed.withColumns(timestamp_cols).withColumn("sound", is_valid)

    def files(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """List the accepted files that may overlap the date range, including empty files.

        The result has ``file_path``, ``n_bytes`` and ``day``, which is null outside day partitions.
        """

        def may_overlap_range(folder: str) -> bool:
            match = re.match(_DAY_PARTITION_PATTERN, f"{folder}/")
            return not match or str(first_day) <= match[1] <= str(last_day)

        folder_filter = (
            None if (first_day, last_day) == (date.min, date.max) else may_overlap_range
        )
        listing = list_files(self._spark, self._folder.uri_of(ACCEPTED), folder_filter)
        return listing.filter(F.col("path").endswith(".json")).select(
            F.concat(F.lit(f"{ACCEPTED}/"), "path").alias("file_path"),
            "n_bytes",
            F.regexp_extract("path", _DAY_PARTITION_PATTERN, 1)
            .try_cast("date")
            .alias("day"),
        )

    def days(self, first_day: date, last_day: date) -> list[date]:
        """Return the sorted dates in a range that have landed messages."""
        files = self.files(first_day, last_day)
        day = F.col("day")
        unpartitioned_days = (
            self.lines_of(files.filter(day.isNull()))
            .filter("sound")
            .select(F.to_date("ts"))
        )
        landed_days = (
            files.select(day)
            .union(unpartitioned_days)
            .filter(day.between(first_day, last_day))
        )
        return sorted(row.day for row in landed_days.distinct().collect())

    def with_uri(self, files: DataFrame) -> DataFrame:
        """Add the full ``uri`` of each ``file_path``."""
        return files.withColumn(
            "uri", F.concat(F.lit(f"{self._folder.uri}/"), "file_path")
        )

    def rejected(self) -> DataFrame:
        """Read the quarantined deliveries with their rejection ``reason``."""
        reader = self._spark.read.schema(SCHEMAS["telemetry_messages"])
        reader = reader.options(
            timestampNTZFormat=_TIME_FORMAT, recursiveFileLookup=True
        )
        folders = (
            [self._folder.uri_of(REJECTED)] if self._folder.exists(REJECTED) else []
        )
        return reader.json(folders).withColumn("reason", rejection_reason())


def _partition_path_column() -> Column:
    """Build the ``folder`` column, the target partition path of each delivery."""
    reason = rejection_reason()
    base_dir = F.when(reason.isNull(), ACCEPTED).otherwise(REJECTED)
    day = F.concat(F.lit("day="), F.to_date(F.coalesce("ts", "received_at")))
    return F.concat_ws("/", base_dir, F.coalesce(reason, "vin"), day).alias("folder")


def _with_file_columns(deliveries: DataFrame, buffer_size: int) -> DataFrame:
    """Add each delivery's output ``path``, ``line_no`` and JSON-serialized ``content``."""
    skewed_keys = (
        deliveries.groupBy(*_BUFFER_KEY)
        .agg(F.ceil(F.count("*") / LANE_ROWS).alias("n_lanes"))
        .filter(F.col("n_lanes") > 1)
    )
    salt = F.pmod(F.xxhash64("event_id"), F.coalesce("n_lanes", F.lit(1)))
    salted_window = Window.partitionBy(*_LANE_KEY)
    line_no = F.row_number().over(salted_window.orderBy("event_id")) - 1
    digest = F.hex(F.bit_xor(F.xxhash64("event_id", "line_no")).over(salted_window))
    stem = F.concat_ws("_", "batch", digest, F.floor(F.col("line_no") / buffer_size))
    json_line = F.to_json(F.struct(*_LINE_SCHEMA), {"timestampNTZFormat": _TIME_FORMAT})
    return (
        deliveries.join(broadcast_if_small(skewed_keys), _BUFFER_KEY, "left")
        .withColumn("lane", salt)
        .withColumn("line_no", line_no)
        .withColumn("path", F.concat("folder", F.lit("/"), stem, F.lit(".json")))
        .withColumn("content", F.concat(json_line, F.lit("\n")))
    )
