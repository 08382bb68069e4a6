"""Plans for the zones, geometries and editions of stored boundary layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.jobs.upserts import merge_editions
from zonecover.operators import editions, neighbours, shapes, simplify, zones
from zonecover.operators.dissolve import dissolve
from zonecover.plans.inputs import MapTables
from zonecover.rendering.style import DOTS_PER_INCH, PAGE_INCHES
from zonecover.sources.tables import Tables
from zonecover.storage.output import Output
from zonecover.storage.scratch import output_or_scratch


def zone_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's distinct zones in both modes, numbered in lexicographic order."""
    return zones.with_zone_position(MapTables(spark, data_dir).domain)


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of each layer."""
    tables = Tables(spark, data_dir)
    extents = shapes.layer_extent(tables["zone_features"])
    layers = tables["zone_layers"].select("layer_id")
    return layers.join(extents, "layer_id", "left").fillna(
        0, ["n_features", "n_points"]
    )


def audit_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features whose geometry would render incorrectly or not at all."""
    return shapes.audit_geometry(Tables(spark, data_dir)["zone_features"])


def zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent postal zones with the length of their shared border."""
    features = Tables(spark, data_dir)["zone_features"]
    return neighbours.compute_zone_adjacency(
        zones.select_postal_features(features)
    ).drop("map_mode")


def dissolve_departments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a layer dissolved by department, and return the size of each department."""
    sizes, features = dissolve(Tables(spark, data_dir)["zone_features"], "dep")
    Output(spark, output_or_scratch(spark, output, "departments")).replace(
        "departments", features
    )
    return sizes


def simplify_outlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write features simplified to within one export pixel, and list each ring's kept vertices."""
    features = Tables(spark, data_dir)["zone_features"]
    simplified = simplify.simplify_outlines(features, PAGE_INCHES * DOTS_PER_INCH)
    sink = Output(spark, output_or_scratch(spark, output, "thinned"))
    rings = F.posexplode(F.arrays_zip("n_points", "kept")).alias("index", "ring")
    return (
        sink.replace("features", simplified)
        .select("feature_id", "max_error", rings)
        .select(
            "feature_id",
            (F.col("index") + 1).cast("long").alias("ring_no"),
            F.col("ring.n_points").cast("long").alias("n_points"),
            "max_error",
            "ring.kept",
        )
    )


def layer_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postal zones added, removed or changed between successive editions of a territory."""
    tables = Tables(spark, data_dir)
    postal_features = zones.select_postal_features(tables["zone_features"])
    return editions.diff_editions(tables["zone_layers"], postal_features)


def zone_validity_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the table of validity periods for all postal zones.

    Each territory's current edition is loaded first so that the table is usable early. Older
    editions are backfilled afterwards.
    """
    tables = Tables(spark, data_dir)
    layers = tables["zone_layers"]
    features = tables["zone_features"]
    outdated = editions.find_outdated_layers(layers)
    output = output_or_scratch(spark, output, "validity")
    merge_editions(layers.join(outdated, "layer_id", "left_anti"), features, output)
    return merge_editions(
        layers.join(outdated, "layer_id", "left_semi"), features, output
    )
