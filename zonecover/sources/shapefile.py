"""Load shapefile bundles into DataFrames.

A partially corrupt bundle must produce no features, so each bundle is first validated in full and
only the result is kept. Its features are then decoded and streamed into the caller's query.
File contents and geometries are never checkpointed or shuffled.

A large bundle of unarchived files is divided into *splits*: record ranges planned from the offsets
in its ``.shx`` index. Each split is validated and decoded by its own task, which reads only that
range of the three files. Archives are not splittable, so each is streamed by a single task.
"""

import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecover.functions.attributes import declared_type, typed_values
from zonecover.functions.geometry import GEOMETRY_TYPE
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.session import repartition_across_cluster
from zonecover.sources.blobs import (
    BLOB_TYPE,
    BlobOpener,
    flat_map_rows,
    iter_batch_rows,
    stored_blob,
)
from zonecover.sources.shapefile_format import (
    SLICE_BYTES,
    Part,
    check_slice,
    read_slices,
    decode_slice,
    plan_splits,
    read_layout,
    resolve_encoding,
)
from zonecover.sources.uploads import (
    BUNDLE_KEY,
    COMPONENTS,
    is_corruption_error,
    select_upload_bundles,
)
from zonecover.storage.folder import Folder, Location
from zonecover.storage.scratch import materialize

# Target split size in bytes, counting both shapes and attributes.
SPLIT_BYTES = 16 << 20

_BLOB_COLUMNS = ["archive", *COMPONENTS]
_FILES_TYPE = f"struct<{','.join(f'{name}:{BLOB_TYPE}' for name in _BLOB_COLUMNS)}>"
_ORIGIN_TYPE = (
    "struct<upload_id:long,source:string,file_id:long,version:long,shp_path:string>"
)
_FIELD_TYPE = "struct<name:string,kind:string,start:int,width:int,decimals:int>"
# A split is a half-open range [start, end) of 0-based record indices.
_SPLIT_TYPE = "array<long>"
_INSPECTION_SCHEMA = f"""origin {_ORIGIN_TYPE}, fields array<{_FIELD_TYPE}>, prj string, problem string,
    files {_FILES_TYPE}, splits array<{_SPLIT_TYPE}>"""
_SPLIT_ERROR_SCHEMA = f"origin {_ORIGIN_TYPE}, split {_SPLIT_TYPE}, fault string"
_FEATURE_SCHEMA = f"""origin {_ORIGIN_TYPE}, record_no long, attributes map<string,string>,
    geom {GEOMETRY_TYPE}, prj string"""

# .prj text up to this length is copied into each feature during decoding. Longer text is joined in.
_MAX_INLINE_PRJ_LENGTH = 2048
# Small slices use far more memory than their data, so limit how many are buffered.
_MAX_PENDING_SLICES = 64


class LoadedBundles(NamedTuple):
    """The result of ``scan_shapefile``. Both DataFrames identify each row's source bundle.

    ``layers`` has one row per bundle, with its ``fields``, the ``prj`` text and, if it is invalid,
    the ``problem``. ``features`` has the non-deleted records of valid bundles: a 1-based
    ``record_no``, all ``attributes`` as strings, and ``geom``. They are decoded on every action.
    """

    layers: DataFrame
    features: DataFrame


def scan_shapefile(
    bundles: DataFrame, keep_shapes: bool = True, split_bytes: int = SPLIT_BYTES
) -> LoadedBundles:
    """Decode every bundle. A corrupt bundle produces no features and does not affect the others.

    If ``keep_shapes`` is false, shapes are still validated but ``geom`` is null.
    """
    origin = F.struct(*BUNDLE_KEY, "file_id", "version", "shp_path").alias("origin")
    sources = bundles.select(origin, "problem", F.struct(*_BLOB_COLUMNS).alias("files"))
    inspected = materialize(
        flat_map_rows(
            sources, partial(_inspect_bundle, split_bytes), _INSPECTION_SCHEMA
        )
    )

    is_valid = F.col("problem").isNull()
    is_split = F.array_size("splits") > 1
    is_inline = F.col("files").isNull()
    has_long_prj = F.length("prj") > _MAX_INLINE_PRJ_LENGTH
    counts = (
        F.count_if(is_valid & condition)
        for condition in (is_split, is_inline, has_long_prj)
    )
    n_split, n_inline, n_long_prj = inspected.agg(*counts).first()
    if n_split:
        inspected = materialize(
            _with_split_errors(_explode_splits(inspected.where(is_split)), inspected)
        )

    valid_bundles = inspected.where(is_valid)
    splits = _explode_splits(valid_bundles.where(~is_inline))
    if n_inline:
        # Re-read inline content from the source table to avoid storing it twice.
        inline_ranges = valid_bundles.where(is_inline).select(
            "origin", F.explode("splits").alias("split")
        )
        inline_splits = lookup(
            sources.drop("problem"), broadcast_if_small(inline_ranges), "origin"
        )
        splits = splits.unionByName(inline_splits)
    features = _decode_splits(splits, keep_shapes)
    if n_long_prj:
        prj_lookup = valid_bundles.where(has_long_prj).select(
            "origin", F.col("prj").alias("long_prj")
        )
        features = lookup(features, broadcast_if_small(prj_lookup), "origin", "left")
        features = features.withColumn("prj", F.coalesce("prj", "long_prj"))
    return LoadedBundles(
        inspected.select("origin.*", "fields", "prj", "problem"),
        features.select("origin.*", "record_no", "attributes", "geom", "prj"),
    )


def read_shapefile(spark: SparkSession, path: Location) -> DataFrame:
    """Read a ``.shp`` or ``.zip`` file into a feature DataFrame with a typed column per attribute.

    ``layer_id`` is 0, ``feature_id`` is the record number and ``crs`` is the ``.prj`` text. Raises
    ``ValueError`` if the file cannot be loaded.
    """
    parent, _, name = Folder.at(spark, path).uri.rpartition("/")
    folder, (stem, _, extension) = Folder(parent), name.rpartition(".")
    if not folder.exists(name):
        raise FileNotFoundError(path)
    is_archive = extension.lower() == "zip"
    names = (
        [name]
        if is_archive
        else [n for n in folder.names() if _is_component_of(n, stem)]
    )
    files = spark.createDataFrame(
        [(0, 0, name) for name in names],
        "upload_id long, file_id long, file_path string",
    )
    layers, features = scan_shapefile(
        select_upload_bundles(
            files.withColumn("file", stored_blob(folder, F.col("file_path")))
        )
    )
    layer = layers.first()
    if layer is None or layer.problem:
        raise ValueError(
            f"Cannot load {path}: {layer.problem if layer else 'not a shapefile'}"
        )

    columns = {
        "layer_id": F.lit(0).cast("long"),
        "feature_id": F.col("record_no"),
        "geom": F.col("geom"),
        "crs": F.col("prj"),
    }
    for field in layer.fields:
        column_name = field.name
        while column_name.lower() in map(str.lower, columns):
            column_name += "_"
        raw_value = F.col("attributes")[field.name]
        columns[column_name] = typed_values(raw_value)[
            declared_type(field.kind, field.decimals)
        ]
    return materialize(
        features.select(*(column.alias(name) for name, column in columns.items()))
    )


def _is_component_of(name: str, stem: str) -> bool:
    file_stem, _, extension = name.rpartition(".")
    return file_stem == stem and extension.lower() in COMPONENTS


def _explode_splits(inspected: DataFrame) -> DataFrame:
    splits = inspected.select("origin", "files", F.explode("splits").alias("split"))
    return repartition_across_cluster(splits, "origin", "split")


def _with_split_errors(splits: DataFrame, inspected: DataFrame) -> DataFrame:
    """Validate the splits and record each bundle's first error as its ``problem``."""
    first_error = F.min_by("fault", "split").alias("fault")
    errors = (
        flat_map_rows(splits, _check_split, _SPLIT_ERROR_SCHEMA)
        .groupBy("origin")
        .agg(first_error)
    )
    joined = inspected.join(errors, "origin", "left")
    return joined.withColumn("problem", F.coalesce("problem", "fault")).drop("fault")


def _decode_splits(splits: DataFrame, keep_shapes: bool) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_FEATURE_SCHEMA))

    def decode_split(row: dict, opener: BlobOpener) -> Iterator[pa.RecordBatch]:
        with _open_bundle(row["files"], opener) as bundle:
            inline_prj = (
                bundle.prj if len(bundle.prj or "") <= _MAX_INLINE_PRJ_LENGTH else None
            )
            constants = {"origin": row["origin"], "prj": inline_prj, "geom": None}
            for record_slice in bundle.slices(*row["split"]):
                columns = decode_slice(record_slice, bundle.layout, keep_shapes)
                for name in constants.keys() - columns.keys():
                    value = pa.scalar(constants[name], schema.field(name).type)
                    columns[name] = pa.repeat(value, len(columns["record_no"]))
                yield pa.RecordBatch.from_pydict(columns, schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener, pending, n_bytes = BlobOpener(), [], 0
        for batch in (
            batch
            for row in iter_batch_rows(batches)
            for batch in decode_split(row, opener)
        ):
            pending.append(batch)
            n_bytes += batch.get_total_buffer_size()
            if n_bytes >= SLICE_BYTES or len(pending) == _MAX_PENDING_SLICES:
                yield pa.concat_batches(pending)
                pending, n_bytes = [], 0
        if pending:
            yield pa.concat_batches(pending)

    return splits.mapInArrow(decode_partition, _FEATURE_SCHEMA)


class _OpenBundle(NamedTuple):
    parts: dict[str, Part]
    layout: dict
    prj: str | None

    def slices(self, start: int, end: int) -> Iterator[dict]:
        shp, shx, dbf = (self.parts[name] for name in ("shp", "shx", "dbf"))
        return read_slices(shp, shx, dbf, self.layout, range(start, end))

    def check(self, start: int, end: int) -> None:
        for record_slice in self.slices(start, end):
            check_slice(record_slice, self.layout)


@contextmanager
def _open_bundle(files: dict, opener: BlobOpener) -> Iterator[_OpenBundle]:
    def open_blob(blob: dict) -> Part:
        file, size = opener.open(blob)
        return stack.enter_context(file), size

    def open_member(blob: dict) -> Part:
        member = archive.getinfo(blob["path"])
        return stack.enter_context(archive.open(member)), member.file_size

    def read_text(name: str) -> str | None:
        return (
            parts[name][0].read().decode("utf-8-sig", "replace")
            if name in parts
            else None
        )

    with ExitStack() as stack:
        archive = files["archive"] and zipfile.ZipFile(open_blob(files["archive"])[0])
        open_part = open_member if archive else open_blob
        parts = {name: open_part(files[name]) for name in COMPONENTS if files[name]}
        yield _OpenBundle(
            parts,
            read_layout(parts["dbf"], resolve_encoding(read_text("cpg"))),
            read_text("prj"),
        )


def _inspect_bundle(split_bytes: int, row: dict, opener: BlobOpener) -> Iterator[dict]:
    """Read a bundle's metadata and plan its splits. Single-split bundles are validated immediately."""
    files = row["files"]
    is_stored = all(blob["content"] is None for blob in files.values() if blob)
    result = {"origin": row["origin"], "files": files if is_stored else None}

    def validate() -> None:
        with _open_bundle(files, opener) as bundle:
            result.update(fields=bundle.layout["fields"], prj=bundle.prj)
            splits = [(0, bundle.layout["n_records"])]
            is_large = sum(size for _, size in bundle.parts.values()) > split_bytes
            if is_large and is_stored and not files["archive"]:
                splits = plan_splits(bundle.parts, bundle.layout, split_bytes)
            if len(splits) == 1:
                bundle.check(*splits[0])
            # An archive member's checksum is only verified once it has been read to EOF.
            for file, _ in bundle.parts.values() if files["archive"] else ():
                while file.read(SLICE_BYTES):
                    pass
            result["splits"] = splits

    result["problem"] = row["problem"] or _catch_corruption_error(validate)
    yield result


def _check_split(row: dict, opener: BlobOpener) -> Iterator[dict]:
    def validate() -> None:
        with _open_bundle(row["files"], opener) as bundle:
            bundle.check(*row["split"])

    if error := _catch_corruption_error(validate):
        yield {"origin": row["origin"], "split": row["split"], "fault": error}


def _catch_corruption_error(action: Callable[[], None]) -> str | None:
    try:
        action()
    except Exception as error:
        if not is_corruption_error(error):
            raise
        return f"unreadable: {error}"
    return None
