"""Read uploaded files and group them into shapefile bundles.

*Files* are rows of ``(upload_id, file_id, file_path, file)``, where ``file`` is a blob and a higher
``file_id`` is newer. A *bundle* is the set of components of one shapefile: either loose files or
ZIP archive members that share a stem. Extensions are matched case-insensitively.

Bundles are returned partitioned across the cluster, so decoding them needs no further shuffle.
"""

import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecover.functions.labels import join_names
from zonecover.functions.paths import (
    file_extension,
    file_stem,
    extract_partition_number,
    percent_decoded,
)
from zonecover.operators.joins import broadcast_if_small
from zonecover.operators.ordering import top_n_per_group
from zonecover.session import limit_arrow_batch_size, repartition_across_cluster
from zonecover.sources.blobs import BLOB_TYPE, BlobOpener, inline_blob, stored_blob
from zonecover.sources.listing import list_files
from zonecover.storage.folder import Folder, Location

COMPONENTS = ["cpg", "dbf", "prj", "shp", "shx"]
REQUIRED_COMPONENTS = ["dbf", "shp", "shx"]

# Unique key of a bundle. The source is the archive's path, or the loose files' stem plus ".shp".
BUNDLE_KEY = ["upload_id", "source"]

_FILE_COLUMNS = ["upload_id", "file_id", "file_path"]
# macOS adds a metadata file to this folder for every file it archives.
_MAC_METADATA = r"(\A|/)__MACOSX/"

_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def is_corruption_error(error: Exception) -> bool:
    """Return whether corrupt data caused the error. Storage errors are retried, not quarantined."""
    is_bad_bzip2 = isinstance(error, OSError) and error.args == ("Invalid data stream",)
    return is_bad_bzip2 or isinstance(error, _CORRUPTION_ERRORS)


def files_in_folder(
    spark: SparkSession, location: Location, catalogue: DataFrame | None = None
) -> DataFrame:
    """List the files in a folder partitioned as ``upload_id=7/file_id=42/<path>``.

    Both partition levels are optional: ``upload_id`` defaults to 0 and ``file_id`` to the file's
    modification time. ``%XX`` escapes in the path are decoded.

    User-supplied file names may not be valid on a file system. If a ``catalogue`` maps each
    ``file_id`` to its original ``file_path``, files can be stored under any name.
    """
    path = F.col("path")
    relative_path = F.regexp_replace(
        path, r"\A(upload_id=-?\d+/)?(file_id=-?\d+/)?", ""
    )
    files = list_files(spark, location).select(
        F.coalesce(extract_partition_number(path, "upload_id"), F.lit(0)).alias(
            "upload_id"
        ),
        F.coalesce(extract_partition_number(path, "file_id"), "modified_ns").alias(
            "file_id"
        ),
        percent_decoded(relative_path).alias("file_path"),
        stored_blob(Folder.at(spark, location), path).alias("file"),
    )
    if catalogue is None:
        return files
    original_paths = catalogue.select("file_id", F.col("file_path").alias("sent_as"))
    joined = files.join(original_paths, "file_id", "left")
    return joined.withColumn("file_path", F.coalesce("sent_as", "file_path")).select(
        *files.columns
    )


def files_in_table(table: DataFrame) -> DataFrame:
    """Return the files from a table that stores their contents in ``file_bytes``."""
    limit_arrow_batch_size(table.sparkSession)
    return table.withColumn("file", inline_blob(F.col("file_bytes"))).drop("file_bytes")


def select_loose_components(files: DataFrame) -> DataFrame:
    """Filter to shapefile components, adding ``stem`` and ``component`` columns."""
    path = F.col("file_path")
    parsed = files.withColumns(
        {"stem": file_stem(path), "component": _component_of(path)}
    )
    return parsed.filter(F.col("component").isin(COMPONENTS))


def validate_bundles(files: DataFrame) -> DataFrame:
    """Report the ``extensions`` present and ``missing`` for each upload and loose file stem."""
    present = F.col("present")
    missing = _missing_components(
        {name: F.array_contains(present, name) for name in REQUIRED_COMPONENTS}
    )
    extensions = join_names(
        F.transform(present, lambda name: F.concat(F.lit("."), name))
    )
    return (
        select_loose_components(files)
        .groupBy("upload_id", "stem")
        .agg(F.array_sort(F.collect_set("component")).alias("present"))
        .withColumns(
            {"extensions": extensions, "missing": missing, "ok": missing == ""}
        )
        .drop("present")
    )


def audit_archives(files: DataFrame) -> DataFrame:
    """Summarize each archive and the shapefile it would load, reading only the ZIP directory."""
    has_layer = F.col("shp").isNotNull()
    status = (
        F.when(F.col("members").isNull(), "unreadable")
        .when(~has_layer, "no_shp")
        .when(F.col("missing") != "", "incomplete")
        .otherwise("ok")
    )
    return _with_first_layer(_with_members(_filter_archives(files))).select(
        "file_id",
        "upload_id",
        status.alias("status"),
        F.array_size("members").cast("long").alias("n_members"),
        F.array_size("layers").cast("long").alias("n_layers"),
        F.col("shp").alias("shp_path"),
        F.when(has_layer, F.col("missing")).alias("missing"),
    )


def scan_zip_bundles(files: DataFrame) -> DataFrame:
    """Return one bundle for the latest version of each archive.

    The bundle is built from the first ``.shp`` path outside ``__MACOSX``.
    """
    path_window = Window.partitionBy("upload_id", "file_path")
    latest_archives = (
        repartition_across_cluster(_filter_archives(files), "upload_id", "file_path")
        .withColumn("age", F.row_number().over(path_window.orderBy(F.desc("file_id"))))
        .filter(F.col("age") == 1)
    )
    return _build_zip_bundles(_with_members(latest_archives))


def scan_loose_bundles(files: DataFrame) -> DataFrame:
    """Return one bundle per upload and stem.

    Each component is deduplicated to the latest version of the path that sorts first.
    """
    file_struct = F.struct("file_id", "file_path", "file")
    sort_key = F.struct("file_path", F.bitwise_not("file_id"))
    component_aggs = [
        F.min_by(file_struct, F.when(F.col("component") == name, sort_key)).alias(name)
        for name in COMPONENTS
    ]
    file_ids = [F.col(f"{name}.file_id") for name in COMPONENTS]
    missing = _missing_components(
        {name: F.col(name).isNotNull() for name in REQUIRED_COMPONENTS}
    )
    return (
        repartition_across_cluster(select_loose_components(files), "upload_id", "stem")
        .groupBy("upload_id", "stem")
        .agg(*component_aggs)
        .select(
            "upload_id",
            F.concat("stem", F.lit(".shp")).alias("source"),
            F.greatest(*file_ids).alias("file_id"),
            F.xxhash64(*file_ids).alias("version"),
            F.col("shp.file_path").alias("shp_path"),
            _missing_files_message(missing).alias("problem"),
            F.lit(None).cast(BLOB_TYPE).alias("archive"),
            *(F.col(f"{name}.file").alias(name) for name in COMPONENTS),
        )
    )


def select_upload_bundles(files: DataFrame, *, every_member: bool = False) -> DataFrame:
    """Select one bundle per upload: its latest archive, falling back to its first loose bundle.

    Selection uses file metadata only, so archive contents are not shuffled and loose file contents
    are shuffled once, to group them into bundles. Members under ``__MACOSX`` are ignored unless
    ``every_member`` is set.
    """
    metadata = files.select(*_FILE_COLUMNS)
    is_shp = F.col("component") == "shp"
    archives = _filter_archives(metadata).select(
        "upload_id", "file_id", F.col("file_path").alias("source")
    )
    loose_files = select_loose_components(metadata).select(
        "upload_id",
        F.when(is_shp, F.col("file_path")).alias("shp_path"),
        F.concat("stem", F.lit(".shp")).alias("source"),
    )
    sort_order = [F.desc_nulls_last("file_id"), F.asc_nulls_last("shp_path"), "source"]
    candidates = archives.unionByName(loose_files, allowMissingColumns=True)
    selected = broadcast_if_small(
        top_n_per_group(candidates, ["upload_id"], sort_order, 1)
    )

    selected_archives = _filter_archives(files).withColumn("source", F.col("file_path"))
    selected_archives = selected_archives.join(
        selected, [*BUNDLE_KEY, "file_id"], "left_semi"
    )
    selected_loose = select_loose_components(files).withColumn(
        "source", F.concat("stem", F.lit(".shp"))
    )
    selected_loose = selected_loose.join(selected, BUNDLE_KEY, "left_semi")
    zip_bundles = _build_zip_bundles(_with_members(selected_archives), every_member)
    return zip_bundles.unionByName(scan_loose_bundles(selected_loose))


def _build_zip_bundles(archives: DataFrame, every_member: bool = False) -> DataFrame:
    error_message = (
        F.when(F.col("members").isNull(), "not a complete ZIP archive")
        .when(F.col("shp").isNull(), "no .shp file in the archive")
        .otherwise(_missing_files_message(F.col("missing")))
    )
    member_blobs = [
        F.when(F.col(name).isNotNull(), stored_blob(None, F.col(name))).alias(name)
        for name in COMPONENTS
    ]
    return _with_first_layer(archives, every_member).select(
        "upload_id",
        F.col("file_path").alias("source"),
        "file_id",
        F.col("file_id").alias("version"),
        F.col("shp").alias("shp_path"),
        error_message.alias("problem"),
        F.col("file").alias("archive"),
        *member_blobs,
    )


def _filter_archives(files: DataFrame) -> DataFrame:
    return files.filter(file_extension(F.col("file_path")) == ".zip")


def _component_of(path: Column) -> Column:
    return F.substr(file_extension(path), F.lit(2))


def _missing_components(is_present: dict[str, Column]) -> Column:
    return join_names(
        F.array(
            *(F.when(~is_present[name], f".{name}") for name in REQUIRED_COMPONENTS)
        )
    )


def _missing_files_message(missing: Column) -> Column:
    return F.when(missing != "", F.concat(F.lit("missing files: "), missing))


def _with_members(archives: DataFrame) -> DataFrame:
    """Add ``members``, the file paths in each archive, or null if it is corrupt or truncated."""
    return archives.withColumn(
        "members", F.arrow_udf(_read_member_names, "array<string>")("file")
    )


def _with_first_layer(archives: DataFrame, every_member: bool = False) -> DataFrame:
    """Add ``layers`` (the ``.shp`` members) and the path of each component of the first layer."""

    def filter_by_component(members_col: str, component: str) -> Column:
        return F.filter(members_col, lambda member: _component_of(member) == component)

    layers = filter_by_component("members", "shp")
    if not every_member:
        layers = F.filter(layers, lambda member: ~member.rlike(_MAC_METADATA))
    return (
        archives.withColumn("layers", layers)
        .withColumn("stem", file_stem(F.array_min("layers")))
        .withColumn(
            "own",
            F.filter("members", lambda member: file_stem(member) == F.col("stem")),
        )
        .withColumns(
            {name: F.array_min(filter_by_component("own", name)) for name in COMPONENTS}
        )
        .withColumn(
            "missing",
            _missing_components(
                {name: F.col(name).isNotNull() for name in REQUIRED_COMPONENTS}
            ),
        )
    )


def _read_member_names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    opener = BlobOpener()

    def list_members(blob: dict) -> list[str] | None:
        file, _ = opener.open(blob)
        try:
            with file, zipfile.ZipFile(file) as archive:
                return [name for name in archive.namelist() if not name.endswith("/")]
        except Exception as error:
            if is_corruption_error(error):
                return None
            raise

    for blobs in batches:
        yield pa.array(
            [list_members(blob.as_py()) for blob in blobs], pa.list_(pa.string())
        )
