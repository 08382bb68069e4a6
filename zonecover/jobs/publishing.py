"""Publish uploads as stored layers for the map rendering jobs.

The output is a data folder with the append-only tables ``zone_layers.parquet`` and
``zone_features.parquet``. Each upload represents a territory. Any change to its files or its key
is published as a new edition, so maps that use earlier editions are unaffected.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.functions.attributes import typed_attributes
from zonecover.functions.codes import POSTAL
from zonecover.functions.paths import file_stem
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.operators.layer_keys import with_key_attribute
from zonecover.operators.ordering import number_rows
from zonecover.sources.shapefile import scan_shapefile
from zonecover.sources.uploads import select_upload_bundles
from zonecover.storage.folder import Folder, Location
from zonecover.storage.output import Output
from zonecover.storage.scratch import materialize

LAYERS = "zone_layers.parquet"
FEATURES = "zone_features.parquet"
DEGREES = "EPSG:4326"

# Number of low bits in a feature id that hold the record number. The high bits hold the layer id.
_RECORD_BITS = 32


class PublishResult(NamedTuple):
    """The latest edition of each upload, and reports on uploads that failed validation.

    ``layers`` includes the ``prj`` text. ``features`` includes ``upload_id``, ``record_no`` and all
    ``attributes`` as typed values. ``quarantine`` lists uploads without a valid layer, with the
    ``problem``. ``missing_keys`` lists uploads whose layer lacks the ``key_column``, with the
    ``available`` columns; these layers are published with null keys.
    """

    layers: DataFrame
    features: DataFrame
    quarantine: DataFrame
    missing_keys: DataFrame


def publish_layers(
    files: DataFrame, uploads: DataFrame, output: Location, published_on: date
) -> PublishResult:
    """Publish a layer for each upload that is new or has changed since the last run.

    ``files`` comes from ``sources.uploads``: archives and individual files, from a folder or table.
    """
    store = Output(uploads.sparkSession, output)
    files_hash = F.bit_xor(F.xxhash64("file_id", "file_path")).alias("files")
    hashed_uploads = uploads.join(
        files.groupBy("upload_id").agg(files_hash), "upload_id", "left"
    )
    state_hash = F.xxhash64("files", "map_mode", "key_column").alias("state")
    pending = hashed_uploads.select("upload_id", "map_mode", "key_column", state_hash)
    if store.loads():
        processed = store.current("uploads", ["upload_id"])
        pending = pending.join(processed, ["upload_id", "state"], "left_anti")
    pending = materialize(pending)
    if not store.loads() or not pending.isEmpty():
        _add_editions(store, files, pending, published_on)

    reports = store.current("uploads", ["upload_id"])
    latest_layer_ids = broadcast_if_small(reports.select("layer_id").dropna())
    return PublishResult(
        *(
            store.read(name).join(latest_layer_ids, "layer_id", "left_semi")
            for name in (LAYERS, FEATURES)
        ),
        store.current("quarantine", ["upload_id"], "uploads"),
        store.current("missing_keys", ["upload_id"], "uploads"),
    )


def _add_editions(
    store: Output, files: DataFrame, pending: DataFrame, published_on: date
) -> None:
    pending_files = files.join(
        broadcast_if_small(pending.select("upload_id")), "upload_id", "left_semi"
    )
    bundles, records = scan_shapefile(select_upload_bundles(pending_files))
    valid_uploads = pending.join(bundles.filter(F.col("problem").isNull()), "upload_id")
    numbered = number_rows(
        valid_uploads.withColumns(_key_attributes()), [], ["upload_id"]
    )
    layer_id = F.col("position") + _highest_layer_id(pending.sparkSession, store.folder)
    editions = materialize(numbered.withColumn("layer_id", layer_id))

    layers = editions.select(
        "layer_id",
        F.col("upload_id").alias("territory_id"),
        file_stem(F.substring_index("shp_path", "/", -1)).alias("layer_name"),
        F.when(F.col("prj").startswith("GEOGCS"), DEGREES).alias("crs"),
        F.lit(published_on).alias("published_on"),
        "prj",
    )
    layer_metadata = editions.select(
        "upload_id", "layer_id", "fields", *_key_attributes()
    )
    raw_values = F.col("attributes")
    typed_values = F.col("typed")
    features = (
        lookup(records, broadcast_if_small(layer_metadata), "upload_id")
        .withColumn("typed", typed_attributes(raw_values, F.col("fields")))
        .select(
            (F.shiftleft("layer_id", _RECORD_BITS) + F.col("record_no")).alias(
                "feature_id"
            ),
            "layer_id",
            raw_values[F.col("dep_attribute")].alias("dep"),
            raw_values[F.col("postal_attribute")].alias("code_post"),
            raw_values["NOM"].alias("nom"),
            typed_values["POP"]["integer"].alias("population"),
            "geom",
            "upload_id",
            "record_no",
            typed_values.alias("attributes"),
        )
    )
    reports = with_key_attribute(pending, bundles).drop("prj")

    load = store.begin()
    load.write(FEATURES, features)
    load.write(LAYERS, layers)
    layer_ids = editions.select("upload_id", "layer_id")
    reports = load.write("uploads", reports.join(layer_ids, "upload_id", "left"))
    has_error = F.col("problem").isNotNull()
    load.write("quarantine", reports.filter(has_error).select("upload_id", "problem"))
    missing_keys = reports.filter(~has_error & ~F.col("found"))
    load.write(
        "missing_keys", missing_keys.select("upload_id", "key_column", "available")
    )
    load.commit(full=False)


def _key_attributes() -> dict[str, Column]:
    """Resolve the source attribute for each code. ``key_column`` only overrides the upload's mode."""
    is_postal = F.col("map_mode") == POSTAL
    key_column = F.col("key_column")
    default_postal = F.when(F.array_contains("fields.name", "ID"), "ID").otherwise(
        "CODE_POST"
    )
    return {
        "dep_attribute": F.coalesce(F.when(~is_postal, key_column), F.lit("DEP")),
        "postal_attribute": F.coalesce(F.when(is_postal, key_column), default_postal),
    }


def _highest_layer_id(spark: SparkSession, folder: Folder) -> int:
    """Return the maximum layer id, including uncommitted loads so that ids are never reused."""
    paths = [folder.uri_of(name) for name in (LAYERS, FEATURES) if folder.exists(name)]
    if not paths:
        return 0
    reader = spark.read.schema("layer_id long").option("recursiveFileLookup", True)
    return reader.parquet(*paths).agg(F.max("layer_id")).first()[0] or 0
