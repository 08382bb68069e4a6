"""Helpers for *blob* columns, which hold a file as inline bytes or as a storage reference.

Decoders accept both. With a reference, grouping and shuffling move only paths, and the task that
decodes the file streams it from storage.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecover.arrays import batch_rows
from zonecover.storage.folder import Folder

BLOB_TYPE = "struct<folder:string,path:string,content:binary>"

# Files up to this size are fetched in a single request.
_SMALL_FILE_BYTES = 4 << 20
_ROWS_PER_CHUNK = 32


def inline_blob(content: Column) -> Column:
    return F.struct(F.lit(None), F.lit(None), content).cast(BLOB_TYPE)


def stored_blob(folder: Folder | None, path: Column) -> Column:
    """Reference a file in ``folder`` or, if that is None, in an archive named by another column."""
    return F.struct(F.lit(folder and folder.uri), path, F.lit(None)).cast(BLOB_TYPE)


class BlobOpener:
    """Opens blobs within a task, connecting to each folder once."""

    def __init__(self):
        self._folders: dict[str, Folder] = {}

    def open(self, blob: dict) -> tuple[BinaryIO, int]:
        """Return the blob as a seekable file, along with its size in bytes."""
        if blob["content"] is not None:
            return io.BytesIO(blob["content"]), len(blob["content"])
        file = self._folders.setdefault(blob["folder"], Folder(blob["folder"])).open(
            blob["path"]
        )
        if file.size() > _SMALL_FILE_BYTES:
            return file, file.size()
        with file:
            return io.BytesIO(file.read()), file.size()


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield Arrow rows as dicts, converting in small chunks because rows may hold whole files."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def flat_map_rows(
    df: DataFrame,
    map_fn: Callable[[dict, BlobOpener], Iterable[dict]],
    schema_ddl: str,
    size_fn: Callable[[dict], int] = len,
) -> DataFrame:
    """Flat-map ``map_fn`` over rows and their blobs. ``size_fn`` estimates bytes per output row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = BlobOpener()
        input_rows = iter_batch_rows(batches)
        return batch_rows(
            (output_row for row in input_rows for output_row in map_fn(row, opener)),
            arrow_schema,
            size_fn,
        )

    return df.mapInArrow(map_partition, schema_ddl)
