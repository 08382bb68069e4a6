"""A job's output folder: Parquet tables versioned by numbered loads, never modified in place.

::

    <folder>/<table>/load=7/...    data written by load 7
    <folder>/_loads/7.started
    <folder>/_loads/7.full         commit marker (or 7.partial), written last

A load is visible only once its commit marker exists, so its tables appear atomically and an
interrupted job leaves the previous state readable. A full load supersedes all earlier loads; a
partial load appends to them. Concurrent writers to the same folder are not supported.

Superseded loads stay on disk unless the caller provides a ``delete`` callback. Once they are
deleted, any Parquet reader sees exactly one copy of the table under ``<folder>/<table>``.
"""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecover.operators.joins import lookup
from zonecover.sources.listing import list_files
from zonecover.storage.folder import Delete, Folder, Location

_log = logging.getLogger(__name__)

_STARTED = "started"
_FULL = "full"
_PARTIAL = "partial"


class AtomicLoad:
    """A set of tables and files that are committed atomically."""

    def __init__(self, output: "Output", number: int):
        self._output, self._folder = output, output.folder
        self._schemas: dict[str, StructType] = {}
        self.number = number

    def location(self, name: str) -> str:
        """Return the URI of this load's partition of a table or file collection."""
        return self._folder.uri_of(f"{name}/load={self.number}")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it."""
        df.write.parquet(self.location(name), partitionBy=list(partition_by))
        return self.adopt(name, df)

    def adopt(self, name: str, template_df: DataFrame) -> DataFrame:
        """Register an existing table with this load and read it with ``template_df``'s schema."""
        self._schemas[name] = template_df.schema
        reader = template_df.sparkSession.read.schema(template_df.schema)
        return reader.parquet(self.location(name)).select(*template_df.columns)

    def has(self, name: str) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return Folder(self.location(name)).exists("_SUCCESS")

    def commit(self, *, full: bool) -> None:
        """Make the load visible to readers. A ``full`` load supersedes all earlier loads."""
        schemas = {name: schema.jsonValue() for name, schema in self._schemas.items()}
        marker = f"_loads/{self.number}.{_FULL if full else _PARTIAL}"
        self._folder.write(marker, json.dumps(schemas).encode())
        if full:
            self._output.release_loads_before(self.number)
            for name in schemas:
                _log.info("The current %s table is %s", name, self.location(name))


class Output:
    """Reads and writes the versioned tables in an output folder."""

    def __init__(
        self, spark: SparkSession, folder: Location, delete: Delete | None = None
    ):
        self._spark, self._delete = spark, delete
        self.folder = Folder.at(spark, folder)
        self._markers = Folder(self.folder.uri_of("_loads"))

    def begin(self, resume_key: str = "") -> AtomicLoad:
        """Start the next load. If it is interrupted, a later run can find it by ``resume_key``."""
        number = max(self._states(), default=0) + 1
        self.folder.write(f"_loads/{number}.{_STARTED}", resume_key.encode())
        return AtomicLoad(self, number)

    def unfinished(self, resume_key: str) -> AtomicLoad | None:
        """Return the latest load if it was started with ``resume_key`` but never committed."""
        number, state = max(self._states().items(), default=(0, None))
        if (
            state == _STARTED
            and self._markers.read(f"{number}.{state}") == resume_key.encode()
        ):
            return AtomicLoad(self, number)
        return None

    def loads(self) -> list[AtomicLoad]:
        """Return the active loads (committed and not superseded), oldest first."""
        states = self._states()
        last_full_load = max(
            (number for number, state in states.items() if state == _FULL), default=0
        )
        return [
            AtomicLoad(self, number)
            for number, state in sorted(states.items())
            if number >= last_full_load and state != _STARTED
        ]

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit a single table as a full load, superseding all others, and read it back."""
        load = self.begin()
        written_df = load.write(name, df, partition_by)
        load.commit(full=True)
        return written_df

    def locations(self, name: str) -> list[str]:
        """Return the partition URIs of a table or file collection across all active loads."""
        return [load.location(name) for load in self.loads()]

    def release_loads_before(self, number: int) -> None:
        """Pass the files and markers of all earlier loads to the ``delete`` callback, if set."""
        if self._delete is None or number == 1:
            return
        partition_load = F.regexp_extract("path", r"\A[^/]+/load=(\d+)/", 1)
        marker_load = F.regexp_extract("path", r"\A_loads/(\d+)\.", 1)
        is_earlier = F.concat(partition_load, marker_load).try_cast("long") < number
        uri = F.concat(F.lit(f"{self.folder.uri}/"), "path").alias("uri")
        self._delete(
            list_files(self._spark, self.folder.uri).filter(is_earlier).select(uri)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's rows from all active loads."""
        return self._read_with_load(name).drop("load")

    def current(
        self, name: str, key_cols: Sequence[str], key_table: str | None = None
    ) -> DataFrame:
        """For each non-null key, return the rows from the latest load that contains it.

        If given, ``key_table`` defines which keys each load contains, so a load can also delete a
        key's rows by listing the key without writing any rows for it.
        """
        if len(self.loads()) == 1:
            return self.read(name)
        df = self._read_with_load(name)
        keys_df = self._read_with_load(key_table) if key_table else df
        latest_loads = keys_df.groupBy(*key_cols).agg(F.max("load").alias("load"))
        return (
            lookup(df, latest_loads, [*key_cols, "load"])
            .select(*df.columns)
            .drop("load")
        )

    def _read_with_load(self, name: str) -> DataFrame:
        loads = self.loads()
        if not loads:
            raise FileNotFoundError(
                f"Nothing has been written to {self.folder.uri} yet"
            )
        latest_load = loads[-1].number
        schemas = json.loads(
            self._markers.read(f"{latest_load}.{self._states()[latest_load]}")
        )
        schema = StructType.fromJson(schemas[name]).add("load", "long")
        reader = self._spark.read.schema(schema).option(
            "basePath", self.folder.uri_of(name)
        )
        return reader.parquet(*(load.location(name) for load in loads)).select(
            *schema.names
        )

    def _states(self) -> dict[int, str]:
        states: dict[int, str] = {}
        for marker in self._markers.names():
            number, _, state = marker.partition(".")
            if number.isdigit() and (state != _STARTED or int(number) not in states):
                states[int(number)] = state
        return states
