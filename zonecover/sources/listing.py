"""Folder listings as DataFrames.

Spark's file sources skip empty files and names that start with a dot or an underscore, and hold
the whole file index in one process. Jobs that must account for every file use this module instead.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from zonecover.arrays import batch_rows
from zonecover.operators.plain_json import PlainJsonParser
from zonecover.session import repartition_across_cluster
from zonecover.storage.folder import STAGING_DIR, Entry, Folder, Location, in_hadoop
from zonecover.storage.scratch import ScratchFolder, materialize

# Text files larger than this are split across several tasks.
SPLIT_BYTES = 16 << 20

# Maximum subfolders visited per walk. The rest are deferred to the next round of tasks.
FOLDERS_PER_WALK = 256
# A walk also defers subfolders after this many files, as a few folders can hold most of a tree.
FILES_PER_WALK = 50_000
# Page size for listing the top level of a remote folder.
PAGE_NAMES = 1000

_BATCH_BYTES = 8 << 20
_LOOKAHEAD_BYTES = 64 << 10
_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "modified_ns": pa.int64()}
)
_SPLITS_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "text": pa.binary()}
)


def list_files(
    spark: SparkSession, location: Location, enter: Callable[[str], bool] | None = None
) -> DataFrame:
    """Recursively list a folder's files with relative ``path``, ``n_bytes`` and ``modified_ns``.

    Subfolders whose path fails the ``enter`` predicate are pruned. The listing is materialized
    once, so all consumers see the same snapshot even while new files arrive. A missing folder
    gives an empty listing.

    Names are processed in pages, so no single process holds them all.
    """
    folder = Folder.at(spark, location)
    if folder.is_mounted:
        return list_files_in_subfolders(_paths(spark, 1, F.lit("")), location, enter)
    return list_files_in_subfolders(
        _list_top_level_paginated(spark, folder, enter), location, enter
    )


def list_files_in_subfolders(
    start_paths: DataFrame,
    location: Location,
    enter: Callable[[str], bool] | None = None,
) -> DataFrame:
    """List files like ``list_files``, but only under the subfolders in the ``path`` column.

    A wide tree is walked in rounds. Unvisited subfolders are repartitioned after each round, so
    the work is distributed at whatever depth the tree fans out.
    """
    folder = Folder.at(start_paths.sparkSession, location)
    walk_limits = (FOLDERS_PER_WALK, FILES_PER_WALK)

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry._asdict()
            for batch in batches
            for start in batch["path"].to_pylist()
            for entry in _walk(folder, start, enter, *walk_limits)
        )
        return batch_rows(entries, _FILES_SCHEMA, lambda entry: len(entry["path"]))

    is_file = F.col("n_bytes").isNotNull()
    round_results = []
    while True:
        round_results.append(
            materialize(
                start_paths.mapInArrow(walk_partition, from_arrow_schema(_FILES_SCHEMA))
            )
        )
        unvisited = round_results[-1].where(~is_file).select("path")
        if not unvisited.count():
            return reduce(DataFrame.union, round_results).where(is_file)
        start_paths = repartition_across_cluster(unvisited, "path")


def read_lines(
    files: DataFrame, location: Location, json_parser: PlainJsonParser | None = None
) -> DataFrame:
    """Read the non-empty lines of listed files as ``path``, ``line`` and the sort key ``place``.

    Lines end at LF or EOF. If ``json_parser`` is given, its result per line is added as ``plain``.
    """
    folder = Folder.at(files.sparkSession, location)
    split_bytes = SPLIT_BYTES

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (
            {
                **split,
                "text": _read_lines_in_range(
                    folder, split["path"], split["start"], split_bytes
                ),
            }
            for batch in batches
            for split in batch.to_pylist()
        )
        for batch in batch_rows(
            splits, _SPLITS_SCHEMA, lambda split: len(split["text"])
        ):
            lines = pc.split_pattern(batch["text"], "\n")
            parent_splits = batch.drop_columns("text").take(
                pc.list_parent_indices(lines)
            )
            first_line_indices = lines.offsets.take(
                pc.list_parent_indices(lines)
            ).to_numpy()
            sort_keys = (
                parent_splits["start"].to_numpy()
                + np.arange(len(parent_splits))
                - first_line_indices
            )
            columns = {
                "path": parent_splits["path"],
                "place": sort_keys,
                "line": lines.flatten(),
            }
            if json_parser:
                columns["plain"] = json_parser.read(columns["line"])
            yield pa.record_batch(columns)

    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(split_bytes))
    )
    splits = files.where(F.col("n_bytes") > 0).select(
        "path", split_offsets.alias("start")
    )
    schema_ddl = "path string, place long, line binary"
    if json_parser:
        schema_ddl += f", plain {json_parser.data_type}"
    lines = repartition_across_cluster(splits, "path", "start").mapInArrow(
        read_splits, schema_ddl
    )
    return lines.withColumn("line", F.col("line").cast("string")).where(
        F.col("line") != ""
    )


def with_content(
    files: DataFrame, location: Location, max_bytes: int | None = None
) -> DataFrame:
    """Add a ``content`` column with the bytes of the file at ``path``, up to ``max_bytes``."""
    folder = Folder.at(files.sparkSession, location)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with folder.open(path) as file:
                    contents.append(file.read(max_bytes))
                n_bytes += len(contents[-1])
                if n_bytes >= _BATCH_BYTES or end == len(batch):
                    rows = batch[end - len(contents) : end]
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, n_bytes = [], 0

    schema = StructType(list(files.schema)).add("content", "binary")
    return repartition_across_cluster(files, "path").mapInArrow(read_contents, schema)


def _walk(
    folder: Folder,
    start: str,
    enter: Callable[[str], bool] | None,
    n_folders: int,
    n_files: int = FILES_PER_WALK,
) -> Iterator[Entry]:
    """Yield files under ``start``, and subfolders past the ``n_folders`` or ``n_files`` limit."""
    stack = [start]
    while stack and n_files > 0:
        for entry in folder.entries(stack.pop()):
            if entry.n_bytes is not None:
                n_files -= 1
                yield entry
            elif entry.path == STAGING_DIR or (enter and not enter(entry.path)):
                continue
            elif n_folders:
                n_folders -= 1
                stack.append(entry.path)
            else:
                yield entry
    yield from map(Entry, stack)


def _list_top_level_paginated(
    spark: SparkSession, folder: Folder, enter: Callable[[str], bool] | None
) -> DataFrame:
    """List the ``path`` of each direct child of a folder, holding one page in memory at a time.

    Uses Hadoop's paginated listing because Arrow fetches a remote folder's names all at once.
    """
    file_system, path = in_hadoop(spark, folder.uri)

    def iter_names() -> Iterator[str]:
        statuses = file_system.listStatusIterator(path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if name != STAGING_DIR and (
                enter is None or enter(name) or status.isFile()
            ):
                yield name

    spool = Folder(ScratchFolder(spark, "listing") / "pages")
    n_pages = 0
    names = iter_names() if file_system.exists(path) else iter(())
    while page := "/".join(islice(names, PAGE_NAMES)):
        spool.write(str(n_pages), page.encode())
        n_pages += 1
    pages = with_content(_paths(spark, n_pages, F.col("id")), spool.uri)
    path_col = F.explode(F.split(F.col("content").cast("string"), "/")).alias("path")
    return repartition_across_cluster(pages.select(path_col), "path")


def _paths(spark: SparkSession, n_paths: int, path: Column) -> DataFrame:
    """Create ``n_paths`` rows from the ``path`` expression, which may reference the row ``id``.

    Round-tripping through a JVM RDD makes Spark treat the size as unknown. From a plain range it
    would estimate that all data read from the files is tiny too, and broadcast it.
    """
    jdf = (
        spark.range(n_paths, numPartitions=1)
        .select(path.cast("string").alias("path"))
        ._jdf
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _read_lines_in_range(folder: Folder, path: str, start: int, n_bytes: int) -> bytes:
    """Read the lines that start in a file's byte range, even if they extend past its end."""
    with folder.open(path) as file:
        file.seek(max(start - 1, 0))
        content = file.read(min(start + n_bytes, file.size()) - file.tell())
        chunks = [content.partition(b"\n")[2] if start else content]
        while chunks[-1] and not chunks[-1].endswith(b"\n"):
            chunks.append(b"".join(file.read(_LOOKAHEAD_BYTES).partition(b"\n")[:2]))
    return b"".join(chunks)
