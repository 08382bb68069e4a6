"""Jobs that validate uploaded shapefiles and publish them as layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.functions.geometry import POLYGON, area, point_count, ring_count
from zonecover.jobs.publishing import DEGREES, publish_layers
from zonecover.operators import coverage
from zonecover.operators.joins import lookup
from zonecover.operators.layer_keys import (
    key_uploaded_features,
    with_key_attribute,
    with_key_counts,
)
from zonecover.sources import uploads
from zonecover.sources.shapefile import scan_shapefile
from zonecover.sources.tables import Tables
from zonecover.storage.scratch import output_or_scratch


def validate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which required shapefile components are present or missing in each loose bundle."""
    return uploads.validate_bundles(Tables(spark, data_dir)["bundle_files"])


def audit_zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded archive's contents and which shapefile would be loaded from it."""
    return uploads.audit_archives(
        uploads.files_in_table(Tables(spark, data_dir)["bundle_files"])
    )


def check_layer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded layer has the chosen key column, and list available columns."""
    tables = Tables(spark, data_dir)
    files = uploads.files_in_table(tables["bundle_files"])
    bundles = uploads.select_upload_bundles(files, every_member=True)
    layers, features = scan_shapefile(bundles, keep_shapes=False)
    checked_uploads = with_key_attribute(tables["layer_uploads"], layers).filter(
        F.col("problem").isNull()
    )
    return with_key_counts(
        checked_uploads, key_uploaded_features(checked_uploads, features)
    ).select("upload_id", "key_column", "found", "available", "n_blank", "n_zones")


def publish_uploaded_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each upload as a layer for the map jobs, then read back and describe its features.

    All layers are dated with the latest file upload date.
    """
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output, "published")
    files = uploads.files_in_table(tables["bundle_files"])
    publish_date = files.agg(F.max(F.to_date("uploaded_at"))).first()[0] or date(
        1970, 1, 1
    )
    published = publish_layers(files, tables["layer_uploads"], output, publish_date)

    attributes = F.col("attributes")
    kind = F.col("geom.kind")
    rings = F.col("geom.rings")
    attribute_cols = {
        "alt_moy": F.coalesce(
            attributes["ALT_MOY"]["double"], attributes["ALT_MOY"]["integer"]
        ),
        "rural": attributes["RURAL"]["boolean"],
        "maj": attributes["MAJ"]["date"],
    }
    geometry_cols = {
        "kind": F.lower(kind),
        "n_parts": ring_count(rings),
        "n_points": point_count(rings),
        "area": F.when(kind == POLYGON, area(rings)).otherwise(0.0),
    }
    in_degrees = F.when(F.col("prj").isNotNull(), F.col("crs").eqNullSafe(DEGREES))
    layer_units = published.layers.select("layer_id", in_degrees.alias("in_degrees"))
    passthrough_cols = [
        "upload_id",
        "record_no",
        "dep",
        "code_post",
        "nom",
        "population",
    ]
    enriched_features = lookup(
        published.features.withColumns(attribute_cols | geometry_cols),
        layer_units,
        "layer_id",
    )
    return enriched_features.select(
        *passthrough_cols, *attribute_cols, "in_degrees", *geometry_cols
    )


def input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for a run: uploaded files, stored features and request rows."""
    tables = Tables(spark, data_dir)
    return coverage.input_counts(
        n_files=tables["bundle_files"],
        n_features=tables["zone_features"],
        n_rows=tables["request_rows"],
    )
