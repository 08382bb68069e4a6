"""Read the code column from user-uploaded CSV files.

Spark's CSV source requires the same header in all files, cannot reject a single file, and cannot
split a file with quoted line breaks. This module uses two passes instead. The first validates each
file, scanning large files as parallel byte ranges, and keeps only the validation result and record
offsets. The second reads each range independently and streams the rows into the caller's query.

Cells stay strings: parsed as numbers, ``01`` would lose its zero and ``59000`` could gain a decimal.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.functions.codes import unless_missing
from zonecover.functions.paths import extract_partition_number, percent_decoded
from zonecover.operators.ordering import top_n_per_group
from zonecover.session import repartition_across_cluster
from zonecover.sources import csv_ranges
from zonecover.sources.blobs import BLOB_TYPE, BlobOpener, flat_map_rows, stored_blob
from zonecover.sources.listing import list_files
from zonecover.storage.folder import Folder, Location
from zonecover.storage.scratch import materialize

DEFAULT_CODE_COLUMN = "CP"

# Stored files larger than this are split across multiple tasks.
SPLIT_BYTES = 16 << 20

_CHUNK_RECORDS = 10_000
_REQUEST_SCHEMA = (
    f"map_id long, file_name string, csv_column string, version long, file {BLOB_TYPE}"
)
_PARSE_RESULT_TYPE = "struct<n_parts:long,left_open:boolean,widths:array<long>>"
_RANGE_SUMMARY_SCHEMA = f"{_REQUEST_SCHEMA}, outline struct<start:long,begin:long,outside:{_PARSE_RESULT_TYPE},inside:{_PARSE_RESULT_TYPE}>"
_RANGE_TYPE = "struct<begin:long,in_quotes:boolean,n_before:long,n_started:long>"
_VALIDATION_SCHEMA = f"""{_REQUEST_SCHEMA}, unread_bytes long, code_column string, n_rows long, problem string,
    cell_index int, ranges array<{_RANGE_TYPE}>"""
_CHUNK_SCHEMA = (
    "map_id long, code_column string, first_record_no long, cells array<string>"
)


class RequestScanResult(NamedTuple):
    """The result of ``scan_codes_csv``.

    ``files`` has one row per file, with its ``version`` if provided, and either ``n_rows`` or the
    rejection reason in ``problem``. ``rows`` has every data record of the valid files: a 1-based
    ``record_no`` and ``raw_code`` (null if missing). The rows are re-read on every action.
    """

    files: DataFrame
    rows: DataFrame


def list_latest_csv_files(
    spark: SparkSession, location: Location, columns: DataFrame | str | None = None
) -> DataFrame:
    """Return the latest file for each map in a folder partitioned as ``map_id=7/<name>``.

    ``columns`` specifies the code column, either for all maps or per map as ``(map_id, csv_column)``.
    If that DataFrame also has a ``file_name``, it overrides the stored file's name. ``version``
    is a hash of the file's path, size and modification time, and of those settings.
    """
    map_id = extract_partition_number(F.col("path"), "map_id")
    name = F.substring_index("path", "/", -1)
    all_files = list_files(spark, location).withColumn("map_id", map_id)
    requests = all_files.filter(F.col("map_id").isNotNull() & ~name.startswith("."))
    files = top_n_per_group(
        requests, ["map_id"], [F.desc("modified_ns"), "path"], 1
    ).select(
        "map_id",
        percent_decoded(name).alias("file_name"),
        stored_blob(Folder.at(spark, location), F.col("path")).alias("file"),
        F.xxhash64("path", "n_bytes", "modified_ns").alias("version"),
    )
    if isinstance(columns, DataFrame):
        original_name = (
            F.col("file_name") if "file_name" in columns.columns else F.lit(None)
        )
        settings = columns.select(
            "map_id", "csv_column", original_name.alias("sent_as")
        )
        joined = files.join(settings, "map_id", "left")
        files = joined.withColumn("file_name", F.coalesce("sent_as", "file_name")).drop(
            "sent_as"
        )
    else:
        files = files.withColumn("csv_column", F.lit(columns).cast("string"))
    return files.withColumn("version", F.xxhash64("version", "file_name", "csv_column"))


def single_csv_file(
    spark: SparkSession, path: Location, column: str | None = None
) -> DataFrame:
    """Return a one-row request DataFrame for a CSV file, with ``map_id`` 0."""
    parent, _, name = Folder.at(spark, path).uri.rpartition("/")
    if not Folder(parent).exists(name):
        raise FileNotFoundError(path)
    return spark.createDataFrame(
        [(0, name, column)], "map_id long, file_name string, csv_column string"
    ).withColumn("file", stored_blob(Folder(parent), F.col("file_name")))


def scan_codes_csv(
    files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> RequestScanResult:
    """Validate and read one CSV file per map, given as ``(map_id, file_name, csv_column, file)``.

    Files must be comma-separated UTF-8 with a header. A whole file is rejected, for the first reason
    that applies, if it has invalid UTF-8, lacks the code column, has a record with more cells than
    the header or has an unclosed quote. Results do not depend on ``split_bytes``.
    """
    request_cols = ["map_id", "file_name", "csv_column", "version", "file"]
    if "version" not in files.columns:
        files = files.withColumn("version", F.lit(None).cast("long"))
    files = repartition_across_cluster(files, "map_id", "file_name").select(
        *request_cols
    )
    validation = materialize(
        flat_map_rows(
            files, partial(_validate_if_small, split_bytes), _VALIDATION_SCHEMA
        )
    )

    is_large = F.col("unread_bytes").isNotNull()
    if validation.filter(is_large).count():
        starts = F.explode(
            F.sequence(F.lit(0), F.col("unread_bytes") - 1, F.lit(split_bytes))
        )
        end = F.least(F.col("start") + split_bytes, "unread_bytes").alias("end")
        splits = (
            validation.filter(is_large)
            .withColumn("start", starts)
            .select(*request_cols, "start", end)
        )
        summaries = (
            flat_map_rows(
                repartition_across_cluster(splits, "map_id", "start"),
                _summarize_split,
                _RANGE_SUMMARY_SCHEMA,
            )
            .groupBy(*request_cols)
            .agg(F.sort_array(F.collect_list("outline")).alias("outlines"))
        )
        large_file_validation = materialize(
            flat_map_rows(summaries, _validate_file, _VALIDATION_SCHEMA)
        )
        validation = validation.filter(~is_large).union(large_file_validation)

    read_cols = ["map_id", "file", "code_column", "cell_index"]
    ranges = repartition_across_cluster(
        validation.select(*read_cols, F.explode("ranges").alias("range")),
        "map_id",
        "range",
    )
    chunks = flat_map_rows(ranges, _read_chunks, _CHUNK_SCHEMA, _chunk_bytes)
    rows = chunks.select("*", F.posexplode("cells").alias("index", "cell")).select(
        "map_id",
        (F.col("first_record_no") + F.col("index")).alias("record_no"),
        "code_column",
        unless_missing(F.col("cell")).alias("raw_code"),
    )
    return RequestScanResult(
        validation.select(
            "map_id", "file_name", "version", "code_column", "n_rows", "problem"
        ),
        rows,
    )


def select_code_column(header: list[str], requested: str | None) -> str:
    """Return the requested column (exact match required), defaulting to ``CP``, then the first."""
    if requested is None:
        return DEFAULT_CODE_COLUMN if DEFAULT_CODE_COLUMN in header else header[0]
    if requested not in header:
        raise ValueError(f"no column {requested!r}; available: {', '.join(header)}")
    return requested


def _validate_if_small(
    split_bytes: int, request: dict, opener: BlobOpener
) -> Iterator[dict]:
    """Validate a small or inline file. For any other file, report its size in ``unread_bytes``."""
    file, size = opener.open(request["file"])
    with file:
        if size > split_bytes and request["file"]["content"] is None:
            yield request | {"unread_bytes": size}
        else:
            yield from _validate_file(
                request | {"outlines": [csv_ranges.summarize_range(file, 0, size)]},
                opener,
            )


def _summarize_split(piece: dict, opener: BlobOpener) -> Iterator[dict]:
    with opener.open(piece["file"])[0] as file:
        summary = csv_ranges.summarize_range(file, piece["start"], piece["end"])
    yield piece | {"outline": summary | {"start": piece["start"]}}


def _validate_file(request: dict, opener: BlobOpener) -> Iterator[dict]:
    """Validate a file using its header and the range summaries in ``outlines``."""
    result = dict(request)
    try:
        merged = csv_ranges.MergedRanges(request["outlines"])
        if not merged.n_records:
            raise ValueError("no header")
        if merged.n_records > merged.left_open:
            with opener.open(request["file"])[0] as file:
                header = next(csv_ranges.read_records(file, merged.ranges[0]))
            result["code_column"] = select_code_column(header, request["csv_column"])
            result["cell_index"] = header.index(result["code_column"])
            if merged.widest > len(header):
                raise ValueError("a record has more cells than the header")
        if merged.left_open:
            raise ValueError("a quote is never closed")
        result.update(n_rows=merged.n_records - 1, ranges=merged.ranges)
    except ValueError as error:
        result["problem"] = str(error)
    yield result


def _read_chunks(piece: dict, opener: BlobOpener) -> Iterator[dict]:
    """Yield the code column of a range's data records in chunks. The header is record 0."""
    cell_index = piece["cell_index"]
    record_offset = piece["range"]["n_before"]
    with opener.open(piece["file"])[0] as file:
        records = islice(
            csv_ranges.read_records(file, piece["range"]), record_offset == 0, None
        )
        cells = (
            record[cell_index] if cell_index < len(record) else None
            for record in records
        )
        record_no = max(record_offset, 1)
        while chunk := list(islice(cells, _CHUNK_RECORDS)):
            yield piece | {"first_record_no": record_no, "cells": chunk}
            record_no += len(chunk)


def _chunk_bytes(chunk: dict) -> int:
    return sum(map(sys.getsizeof, chunk["cells"]))
