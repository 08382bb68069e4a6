"""Read and write files whose paths come from a DataFrame column.

Spark's built-in writers generate their own file names and overwrite whole directories. Here each
file is committed individually once it is complete, so a task retry or rerun overwrites the same
path instead of creating a duplicate. Rows are streamed in batches; no file is held in memory.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecover.session import repartition_across_cluster
from zonecover.storage.folder import STAGING_DIR, Folder, Location, in_hadoop

ROW_GROUP_BYTES = 64 << 20
# Parquet files of this size or larger are split across multiple read tasks.
SPLIT_BYTES = 128 << 20

_BATCH_ROWS = 4096
_BUFFER_BYTES = 1 << 20
# Below this row count, dictionary encoding costs more time and space than it saves.
_DICTIONARY_ROWS = 1000

_Encoder = Callable[[Iterator[pa.RecordBatch], pa.NativeFile], None]


def write_files(
    parts: DataFrame,
    folder: Location,
    order_by: Sequence[str] = (),
    by: Sequence[str] = ("path",),
) -> int:
    """Write one file per ``path``, concatenating text or binary ``content`` sorted by ``order_by``.

    ``by`` can name other columns that are constant within a file, which avoids a shuffle when the
    input is already partitioned by them. Returns the number of files written.
    """
    sorted_df = parts.repartition(*by).sortWithinPartitions("path", *order_by)
    return _write_encoded_files(
        sorted_df.select("path", F.col("content").cast("binary")), folder, _encode_raw
    )


def write_parquet_files(
    rows: DataFrame, folder: Location, order_by: Sequence[str] = ()
) -> int:
    """Write one Parquet file per ``path`` and return the number of files written."""
    sorted_df = repartition_across_cluster(rows, "path").sortWithinPartitions(
        "path", *order_by
    )
    return _write_encoded_files(sorted_df, folder, _encode_parquet)


def publish_table(
    rows: DataFrame, folder: Folder, name: str, **options: object
) -> None:
    """Write a Parquet table to a staging directory, then rename it to its final location."""
    staging_uri = folder.uri_of(f"{STAGING_DIR}/{uuid4().hex}")
    rows.write.options(**options).parquet(staging_uri)
    file_system, source = in_hadoop(rows.sparkSession, staging_uri)
    _, target = in_hadoop(rows.sparkSession, folder.uri_of(name))
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not rename {staging_uri} to {name}")


def read_parquet_files(
    files: DataFrame, location: Location, schema: StructType, having: Sequence[str] = ()
) -> DataFrame:
    """Read the ``schema`` columns from each distinct ``path``, skipping missing files.

    Tasks open files directly, which avoids a directory listing. A ``file`` column in ``schema``
    holds each row's source path; any other column missing from a file is null. If ``files`` has
    sizes in ``n_bytes``, as a listing does, the row groups of large files are split across tasks.

    Only rows where every ``having`` column is neither null nor false are returned. Row groups
    whose statistics rule out a match are skipped.
    """
    folder = Folder.at(files.sparkSession, location)
    arrow_schema = to_arrow_schema(schema)

    def read_split(path: str, split: int, n_splits: int) -> Iterator[pa.RecordBatch]:
        with folder.open(path) as file:
            reader = pq.ParquetFile(file)
            row_groups = list(range(split, reader.num_row_groups, n_splits))
            if having:
                row_groups = [
                    i
                    for i in row_groups
                    if _may_have_values(reader.metadata.row_group(i), having)
                ]
            if not row_groups:
                return
            for batch in reader.iter_batches(
                _BATCH_ROWS, row_groups, arrow_schema.names, use_threads=False
            ):
                if batch.schema != arrow_schema:
                    columns = dict(zip(batch.column_names, batch.columns))
                    columns["file"] = pa.repeat(path, len(batch))
                    arrays = [
                        columns.get(name, pa.nulls(len(batch)))
                        for name in arrow_schema.names
                    ]
                    batch = pa.record_batch(arrays, schema=arrow_schema)
                yield reduce(_filter_batch, having, batch)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_pylist())
        split_readers = (
            read_split(**split) for split in splits if folder.exists(split["path"])
        )
        return map(
            pa.concat_batches,
            _group_batches_by_size(chain.from_iterable(split_readers), _BUFFER_BYTES),
        )

    n_bytes = F.col("n_bytes") if "n_bytes" in files.columns else F.lit(0)
    split_counts = files.select(
        "path", (F.floor(n_bytes / SPLIT_BYTES) + 1).alias("n_splits")
    )
    splits = split_counts.withColumn(
        "split", F.explode(F.sequence(F.lit(0), F.col("n_splits") - 1))
    )
    return (
        repartition_across_cluster(splits, "path", "split")
        .distinct()
        .mapInArrow(read_partition, schema)
    )


def _may_have_values(group: pq.RowGroupMetaData, columns: Sequence[str]) -> bool:
    def is_all_null_or_false(stats: pq.Statistics | None) -> bool:
        return stats is not None and (
            stats.null_count == group.num_rows or stats.max is False
        )

    chunks = map(group.column, range(group.num_columns))
    return not any(
        is_all_null_or_false(chunk.statistics)
        for chunk in chunks
        if chunk.path_in_schema in columns
    )


def _filter_batch(rows: pa.RecordBatch, column: str) -> pa.RecordBatch:
    values = rows[column]
    return rows.filter(
        values if pa.types.is_boolean(values.type) else values.is_valid()
    )


def _write_encoded_files(rows: DataFrame, location: Location, encode: _Encoder) -> int:
    folder = Folder.at(rows.sparkSession, location)
    folder.ensure()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_files = 0
        for path, file_batches in groupby(
            _split_batches_by_path(batches), key=itemgetter(0)
        ):
            with folder.create(path) as file:
                encode(map(itemgetter(1), file_batches), file)
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    return (
        rows.mapInArrow(write_partition, "n_files long")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


def _split_batches_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        rows = batch.drop_columns("path")
        run_ends = path_runs.run_ends.to_pylist()
        for path, start, end in zip(
            path_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield path, rows[start:end]


def _encode_raw(batches: Iterator[pa.RecordBatch], file: pa.NativeFile) -> None:
    for batch in batches:
        file.write(b"".join(batch["content"].to_numpy(zero_copy_only=False)))


def _encode_parquet(batches: Iterator[pa.RecordBatch], file: pa.NativeFile) -> None:
    row_groups = map(
        pa.Table.from_batches, _group_batches_by_size(batches, ROW_GROUP_BYTES)
    )
    row_group = next(row_groups)
    options = dict(
        compression="zstd", use_dictionary=len(row_group) >= _DICTIONARY_ROWS
    )
    # Buffer the output to avoid a separate write for every page and header of every column.
    sink = pa.BufferedOutputStream(file, _BUFFER_BYTES)
    with sink, pq.ParquetWriter(
        sink, row_group.schema, store_schema=False, **options
    ) as writer:
        while row_group is not None:
            writer.write_table(row_group)
            row_group = next(row_groups, None)


def _group_batches_by_size(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches until each group reaches ``n_bytes`` or ``_BATCH_ROWS`` batches."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer:
            buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= n_bytes or len(buffer) == _BATCH_ROWS:
            yield buffer
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
    if buffer:
        yield buffer
